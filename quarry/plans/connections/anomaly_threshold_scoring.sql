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
), centres AS (
    SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS cluster, avg(duration) AS duration, avg(src_bytes) AS src_bytes, avg(dst_bytes) AS dst_bytes, avg(land) AS land, avg(wrong_fragment) AS wrong_fragment, avg(urgent) AS urgent, avg(hot) AS hot, avg(failed_logins) AS failed_logins, avg(logged_in) AS logged_in, avg(root_shell) AS root_shell, avg(file_creations) AS file_creations, avg(count) AS count, avg(srv_count) AS srv_count, avg(serror_rate) AS serror_rate, avg(rerror_rate) AS rerror_rate, avg(same_srv_rate) AS same_srv_rate, avg(diff_srv_rate) AS diff_srv_rate, avg(dst_host_count) AS dst_host_count, avg(dst_host_srv_count) AS dst_host_srv_count
    FROM valid GROUP BY label
), dists AS (
    SELECT v.capture_file, v.line_no, v.line, v.label, c.cluster,
           (v.duration - c.duration) * (v.duration - c.duration) + (v.src_bytes - c.src_bytes) * (v.src_bytes - c.src_bytes) + (v.dst_bytes - c.dst_bytes) * (v.dst_bytes - c.dst_bytes) + (v.land - c.land) * (v.land - c.land) + (v.wrong_fragment - c.wrong_fragment) * (v.wrong_fragment - c.wrong_fragment) + (v.urgent - c.urgent) * (v.urgent - c.urgent) + (v.hot - c.hot) * (v.hot - c.hot) + (v.failed_logins - c.failed_logins) * (v.failed_logins - c.failed_logins) + (v.logged_in - c.logged_in) * (v.logged_in - c.logged_in) + (v.root_shell - c.root_shell) * (v.root_shell - c.root_shell) + (v.file_creations - c.file_creations) * (v.file_creations - c.file_creations) + (v.count - c.count) * (v.count - c.count) + (v.srv_count - c.srv_count) * (v.srv_count - c.srv_count) + (v.serror_rate - c.serror_rate) * (v.serror_rate - c.serror_rate) + (v.rerror_rate - c.rerror_rate) * (v.rerror_rate - c.rerror_rate) + (v.same_srv_rate - c.same_srv_rate) * (v.same_srv_rate - c.same_srv_rate) + (v.diff_srv_rate - c.diff_srv_rate) * (v.diff_srv_rate - c.diff_srv_rate) + (v.dst_host_count - c.dst_host_count) * (v.dst_host_count - c.dst_host_count) + (v.dst_host_srv_count - c.dst_host_srv_count) * (v.dst_host_srv_count - c.dst_host_srv_count) AS sq
    FROM valid v, centres c
), scored AS (
    SELECT capture_file, line_no, line, label, cluster, sqrt(sq) AS distance FROM (
        SELECT *, row_number() OVER (PARTITION BY capture_file, line_no ORDER BY sq, cluster) AS rn
        FROM dists) WHERE rn = 1
), t AS (
    SELECT min(distance) AS t FROM (SELECT distance FROM scored ORDER BY distance DESC LIMIT 100)
)
SELECT capture_file, line_no, line, distance FROM scored, t WHERE distance > t.t
