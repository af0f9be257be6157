SELECT partition_day, device_id, session_key, timestamp_s,
    count(*) AS row_count, count(DISTINCT readings) AS variants,
    list_filter([
        CASE WHEN count(DISTINCT [acct_session_id]) > 1 THEN 'acct_session_id' END,
        CASE WHEN count(DISTINCT [input_counter]) > 1 THEN 'input_counter' END,
        CASE WHEN count(DISTINCT [input_octets]) > 1 THEN 'input_octets' END,
        CASE WHEN count(DISTINCT [output_counter]) > 1 THEN 'output_counter' END,
        CASE WHEN count(DISTINCT [output_octets]) > 1 THEN 'output_octets' END,
        CASE WHEN count(DISTINCT [received_at]) > 1 THEN 'received_at' END,
        CASE WHEN count(DISTINCT [session_time_s]) > 1 THEN 'session_time_s' END,
        CASE WHEN count(DISTINCT [status_type]) > 1 THEN 'status_type' END,
        CASE WHEN count(DISTINCT [subscriber_id]) > 1 THEN 'subscriber_id' END,
        CASE WHEN count(DISTINCT [vendor_attrs]) > 1 THEN 'vendor_attrs' END
    ], lambda name: name IS NOT NULL) AS differing_columns
FROM readings
GROUP BY partition_day, device_id, session_key, timestamp_s
HAVING variants > 1
