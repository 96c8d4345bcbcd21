WITH fielded AS (
    SELECT capture_file, line_no, line,
           CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM conn_lines
), checked AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            WHEN f[1] = 'duration' THEN 'header'
            WHEN len(f) <> 23 THEN 'fields'
            WHEN NOT (coalesce(regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[7], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[10], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[12], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[14], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[15], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[16], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[17], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[18], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[19], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[20], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[21], '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(f[22], '[+-]?[0-9]+(\.[0-9]+)?'), false)) THEN 'number'
            WHEN NOT (length(f[2]) > 0 AND length(f[3]) > 0 AND length(f[4]) > 0 AND length(f[23]) > 0)
                THEN 'category'
        END AS reason
    FROM fielded
), fields AS (
    SELECT capture_file, unnest(range(1, 24)) AS field_no, unnest(f) AS value FROM checked WHERE reason IS NULL
), typed AS (
    SELECT capture_file, field_no, field_no IN (2, 3, 4, 23) AS is_text,
           CASE WHEN is_text THEN value ELSE '' END AS text,
           CASE WHEN is_text THEN 0 ELSE TRY_CAST(value AS DOUBLE) END AS number
    FROM fields
), counted AS (
    SELECT capture_file, field_no, is_text, text, number, count(*) AS n FROM typed GROUP BY ALL
), everywhere AS (
    SELECT field_no, is_text, text, number, sum(n) AS all_n, count(*) AS captures FROM counted GROUP BY ALL
), captures AS (
    SELECT capture_file, count(*) AS lines, sum(count(*)) OVER () - count(*) AS other_lines
    FROM checked WHERE reason IS NULL GROUP BY capture_file
), shares AS (
    SELECT c.capture_file, lines, e.*, coalesce(n, 0) AS own_n, own_n / lines AS own,
           (all_n - own_n) / nullif(other_lines, 0) AS other
    FROM captures c CROSS JOIN everywhere e
    LEFT JOIN counted v ON v.capture_file = c.capture_file AND v.field_no = e.field_no
        AND v.text = e.text AND v.number = e.number
), summed AS (
    SELECT *, sum(own - other) OVER (PARTITION BY capture_file, field_no ORDER BY number, text) AS gap FROM shares
)
SELECT capture_file, CAST(field_no AS INTEGER) AS field_no, lines,
       count(*) FILTER (own_n > 0 AND captures = 1) AS new_values,
       CASE WHEN is_text THEN sum(abs(own - other)) / 2 ELSE max(abs(gap)) END AS drift
FROM summed GROUP BY capture_file, field_no, lines, is_text
