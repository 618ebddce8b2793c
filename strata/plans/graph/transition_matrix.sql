-- DuckDB statement of the transition matrix result.
WITH links AS MATERIALIZED (
  SELECT DISTINCT src, dst FROM follows
), outdeg AS MATERIALIZED (
  SELECT src, count(*) AS outdeg FROM follows GROUP BY src
), weights AS MATERIALIZED (
  SELECT l.src, l.dst, 1.0 / o.outdeg AS weight FROM links l JOIN outdeg o ON l.src = o.src
), nodes AS MATERIALIZED (
  SELECT src AS id FROM follows UNION SELECT dst FROM follows
), n AS MATERIALIZED (
  SELECT count(*)::DOUBLE AS n FROM nodes
), step0 AS MATERIALIZED (
  SELECT id, 1.0::DOUBLE AS rank FROM nodes
)
SELECT src, dst, weight FROM weights
