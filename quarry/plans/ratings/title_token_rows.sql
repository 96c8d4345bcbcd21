WITH toks AS (
    SELECT item_id,
           CASE WHEN rtrim(title, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(title, ' '), ' ') END AS t
    FROM titles WHERE title IS NOT NULL
)
SELECT item_id, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS position, unnest(t) AS token
FROM toks
