WITH trials AS (
    SELECT partition_day, device_id,
        greatest(coalesce(input_counter, 0), coalesce(output_counter, 0)) AS peak,
        unnest([0, 100, 300, 500, 899, 900, 901, 65536, 4294967296]) AS counter_limit
    FROM readings
)
SELECT partition_day, counter_limit,
    count(*) FILTER (peak >= counter_limit) AS rows_removed,
    count(*) FILTER (peak < counter_limit) AS rows_kept,
    count(DISTINCT device_id) FILTER (peak >= counter_limit) AS devices_hit
FROM trials
GROUP BY partition_day, counter_limit
