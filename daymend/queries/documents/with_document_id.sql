SELECT sha256(to_json([device_id::VARCHAR, acct_session_id, session_key, timestamp_s::VARCHAR])) AS id, *
FROM readings
