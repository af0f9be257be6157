SELECT * FROM staged_readings WHERE partition_day NOT BETWEEN '20241107' AND '20241119'
