WITH dropped AS (
    SELECT unnest(range(20241107, 20241120) || [20241201, 20250301])::VARCHAR AS partition_day, true AS is_listed
),
live AS (SELECT partition_day, count(*) AS n FROM readings GROUP BY ALL)
SELECT partition_day, coalesce(is_listed, false) AS listed, coalesce(n, 0) AS rows_before,
    CASE WHEN is_listed THEN 0 ELSE n END AS rows_after
FROM live FULL JOIN dropped USING (partition_day)
