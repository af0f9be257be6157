WITH distinct_rows AS (
    SELECT DISTINCT *, coalesce(greatest(input_counter, output_counter), 0) >= 900 AS fails FROM readings
)
SELECT device_id, count(*) AS row_count,
    count(*) FILTER (fails) AS failing_rows,
    count(*) FILTER (input_counter >= 900) AS input_faults,
    count(*) FILTER (output_counter >= 900) AS output_faults,
    failing_rows / row_count AS failing_share,
    min(partition_day) FILTER (fails) AS first_fault_day,
    max(partition_day) FILTER (fails) AS last_fault_day,
    count(DISTINCT partition_day) FILTER (fails) AS fault_days
FROM distinct_rows
GROUP BY device_id
HAVING failing_rows > 0
