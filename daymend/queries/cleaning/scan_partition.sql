SELECT * FROM readings WHERE partition_day = '20250128'
