WITH live AS (
    SELECT partition_day, count(*) AS rows_before,
        count(*) FILTER (coalesce(greatest(input_counter, output_counter), 0) >= 900) AS rows_removed
    FROM readings
    GROUP BY ALL
),
staged AS (
    SELECT partition_day, count(*) AS rows_staged,
        count(*) FILTER (input_counter IS NULL OR output_counter IS NULL) AS null_counter_rows
    FROM (
        SELECT * FROM readings WHERE coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900
        UNION ALL
        SELECT * FROM staged_readings ANTI JOIN live USING (partition_day)
    )
    GROUP BY ALL
)
SELECT partition_day, coalesce(rows_before, 0) AS rows_before, coalesce(rows_removed, 0) AS rows_removed,
    coalesce(rows_staged, 0) AS rows_staged, coalesce(null_counter_rows, 0) AS null_counter_rows
FROM live FULL JOIN staged USING (partition_day)
