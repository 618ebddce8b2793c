SELECT item_id, user_id, pref FROM ratings WHERE pref IS NOT NULL
