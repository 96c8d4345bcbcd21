WITH exact AS (
    SELECT user_id, item_id, rating, rated_at, count(*) AS c FROM user_ratings GROUP BY ALL
), pairs AS (
    SELECT user_id, item_id, count(*) AS variants, sum(c) AS n FROM exact GROUP BY ALL
)
SELECT 'null_rating' AS issue, CAST(coalesce(sum(c) FILTER (WHERE rating IS NULL), 0) AS BIGINT) AS row_count FROM exact
UNION ALL SELECT 'out_of_range', CAST(coalesce(sum(c) FILTER (WHERE rating NOT BETWEEN 1 AND 5), 0) AS BIGINT) FROM exact
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM exact
UNION ALL SELECT 're_rating', CAST(coalesce(sum(n) FILTER (WHERE variants > 1), 0) AS BIGINT) FROM pairs
UNION ALL SELECT 'unknown_item', count(*) FROM user_ratings WHERE item_id NOT IN (SELECT item_id FROM titles)
