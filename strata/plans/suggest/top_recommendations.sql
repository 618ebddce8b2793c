WITH ui AS (
  SELECT user_id, item_id, count(*) AS c, max(pref) AS p FROM ratings WHERE pref IS NOT NULL GROUP BY ALL
), cooc AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.c * b.c) AS n FROM ui a JOIN ui b USING (user_id) GROUP BY ALL
), scores AS (
  SELECT ui.user_id, item_b AS item_id, CAST(sum(ui.p * n) AS DOUBLE) AS score FROM ui JOIN cooc ON ui.item_id = item_a GROUP BY ALL
), ranked AS (
  SELECT scores.*, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rnk
  FROM scores ANTI JOIN ui USING (user_id, item_id)
)
SELECT user_id, CAST(rnk AS INTEGER) AS rnk, item_id, score FROM ranked WHERE rnk <= 10
