SELECT r.i, c.j, coalesce(p.v, 0) AS v
FROM (SELECT DISTINCT i FROM sparse_a) r
CROSS JOIN (SELECT unnest(range(1, (SELECT max(j) FROM sparse_b) + 1)) AS j) c
LEFT JOIN sparse_product p ON p.i = r.i AND p.j = c.j
