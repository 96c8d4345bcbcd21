WITH counted AS (
    SELECT user_id, item_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
        FROM user_ratings WHERE rating BETWEEN 1 AND 5)
    WHERE rn = 1
), popular AS (
    SELECT item_id, pos FROM (
        SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS pos
        FROM counted GROUP BY item_id)
    WHERE pos <= 10
), actual AS (
    SELECT user_id, item_id FROM counted WHERE rating >= 4
), hits AS (
    SELECT a.user_id, p.pos, row_number() OVER (PARTITION BY a.user_id ORDER BY p.pos) AS hit_no
    FROM actual a JOIN popular p ON a.item_id = p.item_id
), sums AS (
    SELECT user_id, sum(hit_no / pos) AS psum FROM hits GROUP BY user_id
), sizes AS (
    SELECT user_id, count(*) AS n_actual FROM actual GROUP BY user_id
), users AS (
    SELECT DISTINCT user_id FROM counted
)
SELECT u.user_id, CAST(coalesce(s.n_actual, 0) AS BIGINT) AS n_actual,
       CASE WHEN coalesce(s.n_actual, 0) = 0 THEN 1.0
            ELSE coalesce(m.psum, 0) / least(s.n_actual, 10) END AS ap
FROM users u LEFT JOIN sizes s ON u.user_id = s.user_id LEFT JOIN sums m ON u.user_id = m.user_id
