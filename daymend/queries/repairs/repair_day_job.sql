SELECT * FROM staged_readings WHERE partition_day <> '20250128'
UNION ALL
SELECT * FROM readings
WHERE partition_day = '20250128' AND coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900
