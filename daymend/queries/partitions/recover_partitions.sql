SELECT partition_day, partition_day >= '20250101' AS newly_registered, count(*) AS row_count
FROM readings
GROUP BY partition_day
