, timed AS (
  SELECT * FROM log WHERE valid AND ts IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM timed WINDOW w AS (PARTITION BY remote_addr ORDER BY ts, log_file, line_no)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY remote_addr ORDER BY ts, log_file, line_no ROWS UNBOUNDED PRECEDING) AS visit
  FROM flagged
)
SELECT remote_addr, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS pv,
       first(request ORDER BY ts, log_file, line_no) AS entry_page, last(request ORDER BY ts, log_file, line_no) AS exit_page
FROM numbered GROUP BY remote_addr, visit
