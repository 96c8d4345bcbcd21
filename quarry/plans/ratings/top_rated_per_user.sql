WITH counted AS (
    SELECT user_id, item_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
        FROM user_ratings WHERE rating BETWEEN 1 AND 5)
    WHERE rn = 1
), ranked AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS INTEGER) AS rank,
           item_id, rating
    FROM counted
)
SELECT r.user_id, r.rank, r.item_id, r.rating, t.title
FROM ranked r LEFT JOIN titles t ON r.item_id = t.item_id WHERE r.rank <= 10
