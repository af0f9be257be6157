WITH RECURSIVE peaks AS (
    SELECT device_id, greatest(coalesce(input_counter, 0), coalesce(output_counter, 0)) AS peak
    FROM (SELECT DISTINCT * FROM readings)
    WHERE device_id IS NOT NULL
),
limits AS (
    SELECT DISTINCT device_id, 900::BIGINT AS counter_limit, 0 AS lowered FROM peaks
    UNION ALL
    SELECT device_id, (10 * sum(peak) // count(*))::BIGINT, lowered + 1
    FROM limits JOIN peaks USING (device_id)
    WHERE peak > 0 AND peak < counter_limit
    GROUP BY device_id, counter_limit, lowered
    HAVING 10 * sum(peak) // count(*) < counter_limit
),
settled AS (
    SELECT device_id, min(counter_limit) AS counter_limit, max(lowered) AS rounds FROM limits GROUP BY ALL
)
SELECT device_id, counter_limit, rounds,
    count(*) FILTER (peak > 0 AND peak < counter_limit) AS values_below,
    count(*) FILTER (peak >= counter_limit) AS values_cut
FROM settled JOIN peaks USING (device_id)
GROUP BY ALL
