SELECT user_id, item_id, pref, rated_at FROM ratings WHERE pref IS NOT NULL
