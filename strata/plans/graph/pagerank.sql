-- DuckDB statement of the pagerank result.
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
), step2 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step1 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step1 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
), step3 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step2 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step2 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
), step4 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step3 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step3 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
), step5 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step4 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step4 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
), step6 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step5 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step5 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
), step7 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step6 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step6 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
), step8 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step7 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step7 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
), step9 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step8 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step8 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
), step10 AS MATERIALIZED (
  SELECT v.id, (1 - 0.85) / (SELECT n FROM n) * (SELECT coalesce(sum(p.rank), 0) FROM step9 p WHERE p.id IN (SELECT src FROM outdeg)) + 0.85 * coalesce(c.contrib, 0) AS rank
  FROM nodes v LEFT JOIN (
    SELECT w.dst, sum(p.rank * w.weight) AS contrib FROM weights w JOIN step9 p ON p.id = w.src GROUP BY w.dst
  ) c ON c.dst = v.id
), result AS (
  SELECT id, CASE WHEN (SELECT sum(rank) FROM step10) <> 0 THEN rank / (SELECT sum(rank) FROM step10) END AS rank FROM step10
)
SELECT id, rank FROM result
