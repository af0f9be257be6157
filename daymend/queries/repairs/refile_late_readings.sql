SELECT DISTINCT * REPLACE (
    CASE
        WHEN timestamp_s >= epoch(DATE '2024-11-01') AND timestamp_s < epoch(DATE '2025-02-01')
            THEN strftime(make_timestamp(timestamp_s * 1000000), '%Y%m%d')
        ELSE partition_day
    END AS partition_day
)
FROM readings
