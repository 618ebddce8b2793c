SELECT a.i, b.j, CAST(sum(CAST(a.x AS HUGEINT) * b.y) AS BIGINT) AS v
FROM dense_a a JOIN dense_b b ON a.k = b.k GROUP BY a.i, b.j
