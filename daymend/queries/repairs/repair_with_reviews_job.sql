WITH latest AS (
    SELECT (acct_session_id, device_id, session_key, timestamp_s, status_type, session_time_s,
            input_counter, output_counter, input_octets, output_octets, vendor_attrs) AS record, is_corrupt
    FROM reviewed_readings
    WHERE is_corrupt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record ORDER BY review_id DESC) = 1
),
judged AS (
    SELECT partition_day,
        coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900 AS passes,
        latest.is_corrupt IS FALSE AS genuine
    FROM readings LEFT JOIN latest
        ON record IS NOT DISTINCT FROM (acct_session_id, device_id, session_key, timestamp_s, status_type,
            session_time_s, input_counter, output_counter, input_octets, output_octets, vendor_attrs)
)
SELECT partition_day, count(*) AS rows_before,
    count(*) FILTER (passes) AS rows_passing,
    count(*) FILTER (genuine AND NOT passes) AS rows_released,
    count(*) FILTER (genuine OR passes) AS rows_staged
FROM judged
GROUP BY ALL
