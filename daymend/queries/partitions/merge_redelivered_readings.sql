WITH added AS (
    SELECT DISTINCT s.*
    FROM staged_readings s
    ANTI JOIN readings r ON r.partition_day = s.partition_day AND r.device_id IS NOT DISTINCT FROM s.device_id
        AND r.session_key IS NOT DISTINCT FROM s.session_key AND r.timestamp_s IS NOT DISTINCT FROM s.timestamp_s
)
SELECT partition_day, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after
FROM (SELECT partition_day, false AS is_new FROM readings UNION ALL SELECT partition_day, true FROM added)
GROUP BY partition_day
