, missing AS (
  SELECT * FROM log WHERE status = 404
), referers AS (
  SELECT request, http_referer, count(*) AS n FROM missing WHERE http_referer <> '"-"' GROUP BY ALL
), top AS (
  SELECT request, first(http_referer ORDER BY n DESC, http_referer) AS top_referer FROM referers GROUP BY request
)
SELECT request, count(*) AS hits, count(DISTINCT remote_addr) AS clients, any_value(top_referer) AS top_referer, max(ts) AS last_at
FROM missing LEFT JOIN top USING (request) GROUP BY request
