SELECT user_id, list_sort(list(item_id)) AS items, CAST(count(*) AS BIGINT) AS n
FROM user_ratings GROUP BY user_id
