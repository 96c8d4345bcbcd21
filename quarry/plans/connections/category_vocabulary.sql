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
), valid AS (
    SELECT capture_file, line_no, line, CAST(f[1] AS DOUBLE) AS duration,
           f[2] AS protocol, f[3] AS service, f[4] AS state,
           CAST(f[5] AS DOUBLE) AS src_bytes,
           CAST(f[6] AS DOUBLE) AS dst_bytes,
           CAST(f[7] AS DOUBLE) AS land,
           CAST(f[8] AS DOUBLE) AS wrong_fragment,
           CAST(f[9] AS DOUBLE) AS urgent,
           CAST(f[10] AS DOUBLE) AS hot,
           CAST(f[11] AS DOUBLE) AS failed_logins,
           CAST(f[12] AS DOUBLE) AS logged_in,
           CAST(f[13] AS DOUBLE) AS root_shell,
           CAST(f[14] AS DOUBLE) AS file_creations,
           CAST(f[15] AS DOUBLE) AS count,
           CAST(f[16] AS DOUBLE) AS srv_count,
           CAST(f[17] AS DOUBLE) AS serror_rate,
           CAST(f[18] AS DOUBLE) AS rerror_rate,
           CAST(f[19] AS DOUBLE) AS same_srv_rate,
           CAST(f[20] AS DOUBLE) AS diff_srv_rate,
           CAST(f[21] AS DOUBLE) AS dst_host_count,
           CAST(f[22] AS DOUBLE) AS dst_host_srv_count,
           f[23] AS label
    FROM checked WHERE reason IS NULL
), pairs AS (
    SELECT DISTINCT 'protocol' AS column_name, protocol AS value FROM valid
    UNION SELECT DISTINCT 'service', service FROM valid
    UNION SELECT DISTINCT 'state', state FROM valid
), vocab AS (
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS idx
    FROM pairs
), lists AS (
    SELECT list(value ORDER BY value) FILTER (WHERE column_name = 'protocol') AS pv,
           list(value ORDER BY value) FILTER (WHERE column_name = 'service') AS sv,
           list(value ORDER BY value) FILTER (WHERE column_name = 'state') AS tv
    FROM vocab
), onehot AS (
    SELECT capture_file, line_no, label,
           list_concat([duration],
                       list_transform(pv, lambda v: CASE WHEN v = protocol THEN 1.0 ELSE 0.0 END),
                       list_transform(sv, lambda v: CASE WHEN v = service THEN 1.0 ELSE 0.0 END),
                       list_transform(tv, lambda v: CASE WHEN v = state THEN 1.0 ELSE 0.0 END),
                       [src_bytes, dst_bytes, land, wrong_fragment, urgent, hot, failed_logins, logged_in, root_shell, file_creations, count, srv_count, serror_rate, rerror_rate, same_srv_rate, diff_srv_rate, dst_host_count, dst_host_srv_count]) AS features
    FROM valid, lists
)
SELECT column_name, value, idx FROM vocab
