WITH volumes AS (
    SELECT *,
        (coalesce(input_counter, 0)::HUGEINT + coalesce(output_counter, 0)) * 4294967296
            + coalesce(input_octets, 0) + coalesce(output_octets, 0) AS volume
    FROM readings
    WHERE subscriber_id IS NOT NULL AND device_id IS NOT NULL AND acct_session_id IS NOT NULL
),
sessions AS (
    SELECT subscriber_id, max(volume) AS usage_before,
        max(volume) FILTER (coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900) AS usage_after
    FROM volumes
    GROUP BY subscriber_id, device_id, acct_session_id
)
SELECT subscriber_id, count(*) AS sessions,
    sum(usage_before)::DECIMAL(38, 0) AS bytes_before,
    sum(coalesce(usage_after, 0))::DECIMAL(38, 0) AS bytes_after
FROM sessions
GROUP BY subscriber_id
