WITH seconds AS (
    SELECT {
            'device_id': device_id, 'session_key': session_key, 'status_type': status_type,
            'session_time_s': session_time_s, 'input_counter': input_counter,
            'output_counter': output_counter, 'input_octets': input_octets, 'output_octets': output_octets
        } AS alike,
        timestamp_s, count(*) AS n
    FROM readings
    WHERE device_id IS NOT NULL AND session_key IS NOT NULL AND timestamp_s IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, timestamp_s::HUGEINT - lag(timestamp_s) OVER (PARTITION BY alike ORDER BY timestamp_s) AS gap
    FROM seconds
),
chains AS (
    SELECT *, count(*) FILTER (gap > 10) OVER (PARTITION BY alike ORDER BY timestamp_s) AS chain FROM gaps
)
SELECT alike.*, first_timestamp_s, last_timestamp_s, row_count
FROM (
    SELECT alike, min(timestamp_s) AS first_timestamp_s, max(timestamp_s) AS last_timestamp_s,
        sum(n)::BIGINT AS row_count
    FROM chains
    GROUP BY alike, chain
)
