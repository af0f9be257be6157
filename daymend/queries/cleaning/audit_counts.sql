SELECT partition_day, count(*) AS rows_before,
    count(*) FILTER (coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900) AS rows_after
FROM readings
GROUP BY partition_day
