-- DuckDB statement of the pagerank step result.
WITH links AS MATERIALIZED (
  SELECT DISTINCT src, dst FROM follows
), outdeg AS MATERIALIZED (
  SELECT src, count(*) AS outdeg FROM follows GROUP BY src
), weights AS MATERIALIZED (
  SELECT l.src, l.dst, 1.0 / o.outdeg AS weight FROM links l JOIN outdeg o ON l.src = o.src
), nodes AS MATERIALIZED (
  SELECT src AS id FROM follows UNION SELECT dst FROM follows UNION SELECT node_id FROM start_ranks
), n AS MATERIALIZED (
  SELECT count(*)::DOUBLE AS n FROM nodes
), step0 AS MATERIALIZED (
  SELECT n.id, coalesce(s.rank, 0.0) AS rank FROM nodes n LEFT JOIN start_ranks s ON s.node_id = n.id
), step1 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step0 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step0 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
)
SELECT id, rank FROM step1
