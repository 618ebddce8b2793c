, timed AS (
  SELECT CAST(date_trunc('week', ts) AS DATE) AS week, remote_addr FROM log WHERE valid AND ts IS NOT NULL
), seen AS (
  SELECT remote_addr, min(week) AS first_week FROM timed GROUP BY remote_addr
), cohorts AS (
  SELECT first_week, count(*) AS everyone FROM seen GROUP BY first_week
)
SELECT first_week, week, count(DISTINCT remote_addr) AS visitors, count(DISTINCT remote_addr) / any_value(everyone) AS share
FROM timed JOIN seen USING (remote_addr) JOIN cohorts USING (first_week) GROUP BY first_week, week
