WITH arrived AS (
    SELECT *, (partition_day >= '20241201')::INTEGER + (partition_day >= '20250101')::INTEGER AS delivery,
        least(timestamp_s, epoch(strptime(partition_day, '%Y%m%d'))::BIGINT + 86400) AS time_s
    FROM readings
),
newest AS (
    SELECT delivery, lag(max_so_far) OVER (ORDER BY delivery) AS newest_before
    FROM (
        SELECT delivery, max(max(time_s) FILTER (timestamp_s IS NOT NULL)) OVER (ORDER BY delivery) AS max_so_far
        FROM arrived GROUP BY delivery
    )
)
SELECT a.* EXCLUDE (delivery, time_s)
FROM arrived a JOIN newest n USING (delivery)
WHERE NOT EXISTS (
    FROM arrived e
    WHERE e.delivery < a.delivery AND coalesce(e.time_s > n.newest_before - 86400, true)
        AND e.device_id IS NOT DISTINCT FROM a.device_id AND e.session_key IS NOT DISTINCT FROM a.session_key
        AND e.timestamp_s IS NOT DISTINCT FROM a.timestamp_s
)
QUALIFY row_number() OVER (
    PARTITION BY a.delivery, device_id, session_key, timestamp_s
    ORDER BY received_at NULLS LAST, partition_day,
        acct_session_id NULLS FIRST, status_type NULLS FIRST, subscriber_id NULLS FIRST,
        session_time_s NULLS FIRST, input_counter NULLS FIRST,
        output_counter NULLS FIRST, input_octets NULLS FIRST, output_octets NULLS FIRST,
        vendor_attrs NULLS FIRST
) = 1
