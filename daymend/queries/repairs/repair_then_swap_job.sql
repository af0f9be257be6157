WITH passing AS (
    SELECT * FROM readings WHERE coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900
)
SELECT * FROM passing
UNION ALL
SELECT * FROM readings ANTI JOIN passing USING (partition_day)
