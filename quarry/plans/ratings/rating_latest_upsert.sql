WITH counted AS (
    SELECT user_id, item_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
        FROM user_ratings WHERE rating BETWEEN 1 AND 5)
    WHERE rn = 1
)
SELECT user_id, item_id, rating, rated_at FROM counted
