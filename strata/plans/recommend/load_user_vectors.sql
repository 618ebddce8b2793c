SELECT user_id, prefs, n_ratings FROM vectors
