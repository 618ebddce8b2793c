-- Shared CTEs: both matrices in coordinate form, and the sparse product.
WITH dense_a AS (
  SELECT i, unnest(range(1, len(cells) + 1)) AS k, unnest(cells) AS x FROM matrix_rows WHERE matrix = 'A'
), dense_b AS (
  SELECT i AS k, unnest(range(1, len(cells) + 1)) AS j, unnest(cells) AS y FROM matrix_rows WHERE matrix = 'B'
), sparse_a AS (
  SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM matrix_entries WHERE matrix = 'A' GROUP BY i, j
), sparse_b AS (
  SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM matrix_entries WHERE matrix = 'B' GROUP BY i, j
), sparse_product AS (
  SELECT a.i, b.j, CAST(sum(CAST(a.v AS HUGEINT) * b.v) AS BIGINT) AS v
  FROM sparse_a a JOIN sparse_b b ON a.j = b.i GROUP BY a.i, b.j
)
