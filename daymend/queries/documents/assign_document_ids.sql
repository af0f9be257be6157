SELECT device_id, acct_session_id, session_key, timestamp_s,
    sha256(to_json([device_id::VARCHAR, acct_session_id, session_key, timestamp_s::VARCHAR])) AS id,
    count(*) AS row_count
FROM readings
GROUP BY device_id, acct_session_id, session_key, timestamp_s
