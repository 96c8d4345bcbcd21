SELECT item_id, count(*) AS row_count
FROM user_ratings r
WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.item_id = r.item_id)
GROUP BY item_id
