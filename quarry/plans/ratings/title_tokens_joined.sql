WITH toks AS (
    SELECT item_id, title,
           CASE WHEN rtrim(title, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(title, ' '), ' ') END AS t
    FROM titles
)
SELECT item_id,
       CASE WHEN title IS NOT NULL THEN array_to_string(t, '') END AS joined,
       CASE WHEN title IS NOT NULL THEN CAST(len(t) AS INTEGER) END AS n_tokens
FROM toks
