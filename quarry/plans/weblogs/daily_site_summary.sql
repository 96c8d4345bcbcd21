WITH cleaned AS (
    SELECT log_file, line_no, line, rtrim(line, chr(13) || ' ') AS clean
    FROM access_lines
), fielded AS (
    SELECT *, string_split(clean, '#') AS f FROM cleaned
), requested AS (
    SELECT *, CASE WHEN len(f) = 7 THEN string_split(f[5], ' ') END AS r FROM fielded
), checked AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(clean, '[\x00-\x20]*') THEN 'blank'
            WHEN len(f) <> 7 THEN 'fields'
            WHEN len(r) <> 3 THEN 'request'
            WHEN NOT (regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL
                      AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) >= 0)
                THEN 'number'
        END AS reason
    FROM requested
), valid AS (
    SELECT log_file, line_no, f[1] AS ip, f[2] AS client_id, f[3] AS user_id, f[4] AS date_time,
           r[1] AS method, r[2] AS url, r[3] AS protocol,
           TRY_CAST(f[6] AS INTEGER) AS response_code, TRY_CAST(f[7] AS BIGINT) AS bytes
    FROM checked
    WHERE reason IS NULL
), dated AS (
    SELECT DISTINCT *, try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS seen
    FROM (SELECT DISTINCT * EXCLUDE (log_file, line_no) FROM valid)
    WHERE regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
), gaps AS (
    SELECT *, CAST(seen AS DATE) AS day, min(CAST(seen AS DATE)) OVER (PARTITION BY ip) AS first_day,
           seen - lag(seen) OVER (PARTITION BY ip ORDER BY seen) > INTERVAL 30 MINUTE AS begins
    FROM dated
    WHERE seen IS NOT NULL
), visits AS (
    SELECT CAST(min(seen) AS DATE) AS day, count(*) AS hits
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY ip ORDER BY seen) AS visit FROM gaps)
    GROUP BY ip, visit
), visits_of_day AS (
    SELECT day, count(*) AS visits, count(*) FILTER (hits = 1) AS bounces FROM visits GROUP BY day
), lines_of_day AS (
    SELECT day, count(*) AS hits, count(DISTINCT ip) AS clients,
           count(DISTINCT ip) FILTER (first_day = day) AS new_clients,
           count(*) FILTER (response_code BETWEEN 400 AND 599) AS errors, CAST(sum(bytes) AS BIGINT) AS total_bytes
    FROM gaps GROUP BY day
)
SELECT day, hits, clients, new_clients, coalesce(visits, 0) AS visits, coalesce(bounces, 0) AS bounces,
       errors, total_bytes
FROM lines_of_day LEFT JOIN visits_of_day USING (day)
