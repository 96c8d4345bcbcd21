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
    SELECT *, try_strptime(CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                                THEN date_time END, '%Y-%m-%d %H:%M:%S') AS seen
    FROM valid
), counted AS (
    SELECT date_trunc('hour', seen) AS hour, count(*) AS hits FROM dated WHERE seen IS NOT NULL GROUP BY 1
), calendar AS (
    SELECT hour, coalesce(hits, 0) AS hits
    FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counted)
    LEFT JOIN counted USING (hour)
), compared AS (
    SELECT hour, hits, avg(hits) OVER week AS usual, stddev_pop(hits) OVER week AS spread,
           count(*) OVER week AS before, hits + sum(hits) OVER week AS any_hits
    FROM calendar WINDOW week AS (ORDER BY hour ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT hour, hits, usual, spread, abs(hits - usual) > 3 * spread AS unusual
FROM compared WHERE before = 168 AND any_hits > 0
