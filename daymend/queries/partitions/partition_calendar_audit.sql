WITH filed AS (
    SELECT partition_day, timestamp_s, epoch(strptime(partition_day, '%Y%m%d'))::BIGINT AS start_s FROM readings
),
calendar AS (SELECT unnest(generate_series(min(start_s), max(start_s), 86400)) AS day_s FROM filed),
own AS (
    SELECT start_s AS day_s, count(*) AS n, count(*) FILTER (timestamp_s < start_s) AS late,
        count(*) FILTER (timestamp_s >= start_s + 86400) AS early, count(*) FILTER (timestamp_s IS NULL) AS untimed
    FROM filed
    GROUP BY ALL
),
elsewhere AS (
    SELECT day_s, count(*) AS strays
    FROM calendar JOIN filed ON timestamp_s >= day_s AND timestamp_s < day_s + 86400 AND start_s <> day_s
    GROUP BY ALL
)
SELECT strftime(make_timestamp(day_s * 1000000), '%Y%m%d') AS partition_day, n IS NULL AS missing,
    coalesce(n, 0) AS row_count, coalesce(late, 0) AS late_rows, coalesce(early, 0) AS early_rows,
    coalesce(untimed, 0) AS untimed_rows, coalesce(strays, 0) AS filed_elsewhere
FROM calendar LEFT JOIN own USING (day_s) LEFT JOIN elsewhere USING (day_s)
