WITH counted AS (
    SELECT user_id, item_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
        FROM user_ratings WHERE rating BETWEEN 1 AND 5)
    WHERE rn = 1
), g AS (
    SELECT item_id, unnest(list_distinct(genres)) AS genre FROM titles
)
SELECT genre, count(*) AS ratings, avg(rating) AS avg_rating
FROM counted JOIN g ON counted.item_id = g.item_id WHERE genre IS NOT NULL GROUP BY genre
