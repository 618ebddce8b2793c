WITH ui AS (
  SELECT DISTINCT user_id, item_id FROM ratings WHERE pref IS NOT NULL
), users AS (
  SELECT item_id, count(*) AS users FROM ui GROUP BY item_id
), shared AS (
  SELECT a.item_id, b.item_id AS similar_id, count(*) AS shared
  FROM ui a JOIN ui b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
), scored AS (
  SELECT s.item_id, similar_id, shared / (a.users + b.users - shared) AS similarity
  FROM shared s JOIN users a ON a.item_id = s.item_id JOIN users b ON b.item_id = similar_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS rnk FROM scored
)
SELECT item_id, CAST(rnk AS INTEGER) AS rnk, similar_id, similarity FROM ranked WHERE rnk <= 10
