WITH live AS (SELECT partition_day, count(*) AS n FROM readings GROUP BY ALL),
staged AS (SELECT partition_day, count(*) AS n FROM staged_readings GROUP BY ALL)
SELECT partition_day,
    CASE WHEN live.n IS NULL THEN 'missing_live' WHEN staged.n IS NULL THEN 'kept_original' ELSE 'promoted' END
        AS status,
    coalesce(live.n, 0) AS rows_before,
    CASE WHEN live.n IS NULL THEN 0 ELSE coalesce(staged.n, live.n) END AS rows_after
FROM live FULL JOIN staged USING (partition_day)
