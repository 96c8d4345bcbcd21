SELECT user_id, item_id, rating, rated_at FROM user_ratings WHERE user_id = 17
