SELECT device_id, acct_session_id, count(*) AS row_count,
    count(*) FILTER (coalesce(greatest(input_counter, output_counter), 0) >= 900) AS removed_rows,
    max(timestamp_s) AS last_timestamp_s,
    max(timestamp_s) FILTER (coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900)
        AS last_kept_timestamp_s,
    CASE
        WHEN removed_rows = row_count THEN 'wiped'
        WHEN last_timestamp_s IS NOT NULL
            AND (last_kept_timestamp_s IS NULL OR last_kept_timestamp_s < last_timestamp_s) THEN 'tail_lost'
        ELSE 'gap'
    END AS impact
FROM readings
WHERE device_id IS NOT NULL AND acct_session_id IS NOT NULL
GROUP BY device_id, acct_session_id
HAVING removed_rows > 0
