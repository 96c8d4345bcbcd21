WITH counted AS (
    SELECT user_id, item_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
        FROM user_ratings WHERE rating BETWEEN 1 AND 5)
    WHERE rn = 1
)
SELECT c.item_id, count(*) AS ratings, avg(c.rating) AS avg_rating, any_value(t.title) AS title
FROM counted c LEFT JOIN titles t ON c.item_id = t.item_id GROUP BY c.item_id
