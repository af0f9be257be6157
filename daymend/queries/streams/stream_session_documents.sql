SELECT device_id, acct_session_id, min(timestamp_s) OVER session AS first_timestamp_s,
    timestamp_s AS last_timestamp_s, input_counter, output_counter,
    coalesce(bool_or(status_type = 'Stop') OVER session, false) AS stopped
FROM readings
WHERE coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900
    AND device_id IS NOT NULL AND acct_session_id IS NOT NULL AND timestamp_s IS NOT NULL
WINDOW session AS (PARTITION BY device_id, acct_session_id)
QUALIFY row_number() OVER (
    PARTITION BY device_id, acct_session_id
    ORDER BY timestamp_s DESC, input_counter DESC NULLS LAST, output_counter DESC NULLS LAST
) = 1
