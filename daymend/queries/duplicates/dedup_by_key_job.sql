SELECT * FROM readings
QUALIFY row_number() OVER (
    PARTITION BY partition_day, device_id, session_key, timestamp_s
    ORDER BY
        acct_session_id NULLS FIRST, status_type NULLS FIRST, subscriber_id NULLS FIRST,
        session_time_s NULLS FIRST, input_counter NULLS FIRST,
        output_counter NULLS FIRST, input_octets NULLS FIRST, output_octets NULLS FIRST,
        vendor_attrs NULLS FIRST, received_at NULLS FIRST
) = 1
