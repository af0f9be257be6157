SELECT *, count(*) OVER same_key AS row_count, count(DISTINCT partition_day) OVER same_key AS day_count
FROM readings
WINDOW same_key AS (PARTITION BY device_id, session_key, timestamp_s)
QUALIFY row_number() OVER (
    PARTITION BY device_id, session_key, timestamp_s
    ORDER BY received_at NULLS LAST, partition_day,
        acct_session_id NULLS FIRST, status_type NULLS FIRST, subscriber_id NULLS FIRST,
        session_time_s NULLS FIRST, input_counter NULLS FIRST,
        output_counter NULLS FIRST, input_octets NULLS FIRST, output_octets NULLS FIRST,
        vendor_attrs NULLS FIRST
) = 1
