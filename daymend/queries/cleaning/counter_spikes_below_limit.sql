WITH counters AS (
    SELECT device_id, acct_session_id, timestamp_s,
        unnest(['input', 'output']) AS counter_name,
        unnest([input_counter, output_counter]) AS counter_value
    FROM readings
    WHERE coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900
        AND device_id IS NOT NULL AND acct_session_id IS NOT NULL AND timestamp_s IS NOT NULL
)
SELECT DISTINCT *,
    min(counter_value) OVER (
        PARTITION BY device_id, acct_session_id, counter_name ORDER BY timestamp_s
        GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS later_minimum
FROM counters
WHERE counter_value >= 0
QUALIFY later_minimum < counter_value
