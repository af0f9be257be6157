WITH windows AS (
    SELECT device_id, coalesce(greatest(input_counter, output_counter), 0) >= 900 AS fails,
        try_cast(timestamp_s::HUGEINT - (timestamp_s % 900 + 900) % 900 - unnest([0, 900, 1800, 2700]) AS BIGINT)
            AS window_start_s
    FROM readings
)
SELECT device_id, window_start_s, count(*) AS row_count, count(*) FILTER (fails) AS failing_rows
FROM windows
WHERE device_id IS NOT NULL AND window_start_s IS NOT NULL
GROUP BY device_id, window_start_s
HAVING failing_rows > 0
