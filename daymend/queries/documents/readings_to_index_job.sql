SELECT device_id || ':' || timestamp_s || ':' || session_key AS id, *
FROM readings
WHERE coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900 AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY
        received_at DESC NULLS LAST, acct_session_id DESC NULLS LAST,
        status_type DESC NULLS LAST, subscriber_id DESC NULLS LAST,
        session_time_s DESC NULLS LAST, input_counter DESC NULLS LAST,
        output_counter DESC NULLS LAST, input_octets DESC NULLS LAST,
        output_octets DESC NULLS LAST, vendor_attrs DESC NULLS LAST,
        partition_day DESC NULLS LAST
) = 1
