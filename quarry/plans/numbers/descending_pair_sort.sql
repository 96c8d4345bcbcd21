WITH trimmed AS (
    SELECT src_file, line_no, line,
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
    FROM value_lines
), fielded AS (
    SELECT *, CASE WHEN regexp_replace(t, ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(t, ',+$', ''), ',') END AS f
    FROM trimmed
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ref,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS value,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS extra
    FROM fielded
), valid AS (
    SELECT * FROM typed WHERE t <> '' AND len(f) = 4 AND value IS NOT NULL
)
SELECT row_number() OVER (ORDER BY value DESC, extra DESC, src_file, line_no) AS position,
       value, extra, t AS line
FROM valid WHERE extra IS NOT NULL
