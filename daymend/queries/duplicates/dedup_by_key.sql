SELECT * FROM readings
QUALIFY row_number() OVER (
    PARTITION BY partition_day, device_id, session_key, timestamp_s
    ORDER BY
        received_at DESC NULLS LAST, acct_session_id DESC NULLS LAST,
        status_type DESC NULLS LAST, subscriber_id DESC NULLS LAST,
        session_time_s DESC NULLS LAST, input_counter DESC NULLS LAST,
        output_counter DESC NULLS LAST, input_octets DESC NULLS LAST,
        output_octets DESC NULLS LAST, vendor_attrs DESC NULLS LAST
) = 1
