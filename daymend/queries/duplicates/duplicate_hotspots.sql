WITH seconds AS (
    SELECT partition_day, timestamp_s, count(*) AS row_count, count(DISTINCT readings) AS distinct_rows,
        row_count - distinct_rows AS surplus_rows, count(DISTINCT device_id) AS devices
    FROM readings
    WHERE timestamp_s IS NOT NULL
    GROUP BY partition_day, timestamp_s
)
SELECT partition_day,
    row_number() OVER (PARTITION BY partition_day ORDER BY surplus_rows DESC, timestamp_s)::INTEGER AS rank_no,
    * EXCLUDE (partition_day)
FROM seconds
WHERE surplus_rows > 0
QUALIFY rank_no <= 5
