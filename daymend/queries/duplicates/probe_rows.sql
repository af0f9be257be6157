SELECT row_number() OVER (
    ORDER BY
        acct_session_id NULLS FIRST, device_id NULLS FIRST, session_key NULLS FIRST,
        timestamp_s NULLS FIRST, status_type NULLS FIRST, subscriber_id NULLS FIRST,
        session_time_s NULLS FIRST, input_counter NULLS FIRST,
        output_counter NULLS FIRST, input_octets NULLS FIRST, output_octets NULLS FIRST,
        vendor_attrs NULLS FIRST, received_at NULLS FIRST, partition_day NULLS FIRST
)::INTEGER AS row_no, *
FROM readings
WHERE timestamp_s = 1731067806
QUALIFY row_no <= 50
