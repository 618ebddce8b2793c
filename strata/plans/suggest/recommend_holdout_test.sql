WITH rated AS (
  SELECT * FROM ratings WHERE pref IS NOT NULL
), held AS (
  SELECT user_id, first(item_id ORDER BY rated_at DESC, item_id) AS held_item FROM rated
  GROUP BY user_id HAVING count(DISTINCT item_id) >= 2
), ui AS (
  SELECT r.user_id, r.item_id, count(*) AS c, max(r.pref) AS p
  FROM rated r ANTI JOIN held h ON r.user_id = h.user_id AND r.item_id = h.held_item GROUP BY ALL
), cooc AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.c * b.c) AS n FROM ui a JOIN ui b USING (user_id) GROUP BY ALL
), scores AS (
  SELECT ui.user_id, item_b AS item_id, sum(ui.p * n) AS score FROM ui JOIN cooc ON ui.item_id = item_a GROUP BY ALL
), ranked AS (
  SELECT scores.*, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position
  FROM scores ANTI JOIN ui USING (user_id, item_id)
)
SELECT held.user_id, held_item, position, coalesce(position <= 10, false) AS hit
FROM held LEFT JOIN ranked ON held.user_id = ranked.user_id AND held_item = ranked.item_id
