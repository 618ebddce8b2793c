SELECT user_id, item_id, score FROM scores WHERE user_id % 10 = 7
