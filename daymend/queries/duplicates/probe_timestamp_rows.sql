WITH probed AS (SELECT * FROM readings WHERE partition_day = '20241108' AND timestamp_s = 1731067806),
stages AS (
    SELECT 'before' AS stage, * FROM probed
    UNION ALL
    SELECT DISTINCT 'after', * FROM probed
)
SELECT stage, row_number() OVER (
    PARTITION BY stage
    ORDER BY
        acct_session_id NULLS FIRST, device_id NULLS FIRST, session_key NULLS FIRST,
        timestamp_s NULLS FIRST, status_type NULLS FIRST, subscriber_id NULLS FIRST,
        session_time_s NULLS FIRST, input_counter NULLS FIRST,
        output_counter NULLS FIRST, input_octets NULLS FIRST, output_octets NULLS FIRST,
        vendor_attrs NULLS FIRST, received_at NULLS FIRST, partition_day NULLS FIRST
)::INTEGER AS row_no, * EXCLUDE (stage)
FROM stages
QUALIFY row_no <= 50
