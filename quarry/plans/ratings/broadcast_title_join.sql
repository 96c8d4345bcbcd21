SELECT r.user_id, r.item_id, r.rating, t.title
FROM user_ratings r JOIN titles t ON r.item_id = t.item_id
