, timed AS (
  SELECT CAST(ts AS DATE) AS day, remote_addr FROM log WHERE valid AND ts IS NOT NULL
), seen AS (
  SELECT remote_addr, min(day) AS first_day FROM timed GROUP BY remote_addr
)
SELECT day, count(*) AS pv, count(DISTINCT remote_addr) AS visitors,
       count(DISTINCT CASE WHEN day = first_day THEN remote_addr END) AS new_visitors
FROM timed JOIN seen USING (remote_addr) GROUP BY day
