SELECT * FROM readings WHERE partition_day BETWEEN '20241107' AND '20241119'
