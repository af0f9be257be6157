WITH distinct_rows AS (SELECT DISTINCT * FROM readings),
key_groups AS (
    SELECT partition_day, 'device_session_time' AS candidate, count(*) AS n,
        device_id IS NULL OR session_key IS NULL OR timestamp_s IS NULL AS has_null
    FROM distinct_rows GROUP BY partition_day, device_id, session_key, timestamp_s
    UNION ALL
    SELECT partition_day, 'device_acct_time', count(*),
        device_id IS NULL OR acct_session_id IS NULL OR timestamp_s IS NULL
    FROM distinct_rows GROUP BY partition_day, device_id, acct_session_id, timestamp_s
    UNION ALL
    SELECT partition_day, 'acct_time', count(*), acct_session_id IS NULL OR timestamp_s IS NULL
    FROM distinct_rows GROUP BY partition_day, acct_session_id, timestamp_s
    UNION ALL
    SELECT partition_day, 'device_time', count(*), device_id IS NULL OR timestamp_s IS NULL
    FROM distinct_rows GROUP BY partition_day, device_id, timestamp_s
)
SELECT partition_day, candidate, sum(n)::BIGINT AS distinct_rows, count(*) AS key_count,
    count(*) FILTER (n > 1) AS conflicting_keys, (sum(n) - count(*))::BIGINT AS rows_lost,
    max(n) AS largest_group, coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows
FROM key_groups
GROUP BY partition_day, candidate
