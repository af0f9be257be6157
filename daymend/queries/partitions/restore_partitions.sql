SELECT * FROM readings
UNION ALL
SELECT * FROM staged_readings ANTI JOIN readings USING (partition_day)
