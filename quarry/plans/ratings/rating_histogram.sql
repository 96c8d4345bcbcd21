SELECT rating, count(*) AS row_count FROM user_ratings GROUP BY rating
