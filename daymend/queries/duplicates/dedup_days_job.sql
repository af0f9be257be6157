SELECT DISTINCT * FROM readings WHERE partition_day BETWEEN '20241107' AND '20241119'
UNION ALL
SELECT * FROM staged_readings WHERE partition_day NOT BETWEEN '20241107' AND '20241119'
