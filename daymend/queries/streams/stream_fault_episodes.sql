WITH gaps AS (
    SELECT device_id, timestamp_s, partition_day,
        timestamp_s::HUGEINT - lag(timestamp_s) OVER (PARTITION BY device_id ORDER BY timestamp_s) AS gap
    FROM readings
    WHERE coalesce(greatest(input_counter, output_counter), 0) >= 900
        AND device_id IS NOT NULL AND timestamp_s IS NOT NULL
),
episodes AS (
    SELECT *, count(*) FILTER (gap > 3600) OVER (PARTITION BY device_id ORDER BY timestamp_s) AS episode FROM gaps
)
SELECT device_id, min(timestamp_s) AS start_s, max(timestamp_s) AS end_s, count(*) AS failing_rows,
    list(DISTINCT partition_day ORDER BY partition_day) AS partition_days
FROM episodes
GROUP BY device_id, episode
