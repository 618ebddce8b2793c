, timed AS (
  SELECT * FROM log WHERE valid AND ts IS NOT NULL
), followed AS (
  SELECT request AS page, lead(request) OVER w AS next_page, lead(ts) OVER w - ts <= INTERVAL 30 MINUTE AS stays
  FROM timed WINDOW w AS (PARTITION BY remote_addr ORDER BY ts, log_file, line_no)
), views AS (
  SELECT page, count(*) AS views FROM followed GROUP BY page
)
SELECT page, next_page, count(*) AS moves, count(*) / any_value(views) AS share
FROM followed JOIN views USING (page) WHERE stays GROUP BY page, next_page
