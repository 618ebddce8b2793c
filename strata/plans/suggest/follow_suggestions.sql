WITH links AS (
  SELECT DISTINCT src, dst FROM follows WHERE src <> dst
), ways AS (
  SELECT a.src AS account_id, b.dst AS suggested_id, count(*) AS via
  FROM links a JOIN links b ON a.dst = b.src AND a.src <> b.dst GROUP BY ALL HAVING count(*) >= 2
)
SELECT ways.* FROM ways ANTI JOIN links ON account_id = src AND suggested_id = dst
