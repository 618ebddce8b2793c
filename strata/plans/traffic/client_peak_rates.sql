, rates AS (
  SELECT remote_addr, ts,
    count(*) OVER (PARTITION BY remote_addr ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS rate
  FROM log WHERE n_tokens >= 12 AND ts IS NOT NULL
)
SELECT remote_addr, count(*) AS requests, max(rate) AS peak, first(ts ORDER BY rate DESC, ts) AS peak_at
FROM rates GROUP BY remote_addr
