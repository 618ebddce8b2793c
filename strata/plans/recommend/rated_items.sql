-- Shared CTEs: rated rows, per-user item counts, co-occurrence and scores.
WITH r AS (
  SELECT user_id, item_id, pref FROM ratings WHERE pref IS NOT NULL
), ui AS (
  SELECT user_id, item_id, count(*) AS c, max(pref) AS p, sum(pref) AS s FROM r GROUP BY user_id, item_id
), cooc AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(sum(a.c * b.c) AS BIGINT) AS n
  FROM ui a JOIN ui b ON a.user_id = b.user_id GROUP BY 1, 2
), scores AS (
  SELECT ui.user_id, cooc.item_b AS item_id, sum(ui.p * cooc.n) AS score,
         sum(ui.s * cooc.n) AS score_all_rows
  FROM ui JOIN cooc ON ui.item_id = cooc.item_a GROUP BY 1, 2
), vectors AS (
  SELECT user_id, list_sort(list({'item_id': item_id, 'pref': pref})) AS prefs,
         CAST(count(*) AS INTEGER) AS n_ratings,
         CAST(user_id AS VARCHAR) || chr(9) || string_agg(CAST(item_id AS VARCHAR) || ':' || CAST(pref AS VARCHAR), ',' ORDER BY item_id, pref) AS line
  FROM r GROUP BY user_id
)
