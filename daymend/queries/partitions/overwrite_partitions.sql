SELECT * FROM readings ANTI JOIN staged_readings USING (partition_day)
UNION ALL
SELECT * FROM staged_readings
