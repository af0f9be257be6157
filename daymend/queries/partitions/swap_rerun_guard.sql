WITH live AS (SELECT partition_day, count(*) AS old_rows FROM readings GROUP BY ALL),
staged AS (SELECT partition_day, count(*) AS new_rows FROM staged_readings GROUP BY ALL),
asked(run_no, partition_day) AS (
    VALUES (1, '20241108'), (2, '20241107'), (2, '20241108'), (2, '20241109'), (3, '20241107'), (3, '20241109')
),
-- The first run leaves a backup that stops the second, unless its day has no live rows.
-- Then the second goes through, and its backups stop the third.
runs AS (
    SELECT *,
        count(old_rows) FILTER (run_no = 1) OVER () > 0 AS second_refused,
        count(old_rows) FILTER (run_no = 3) OVER () > 0 AS third_has_rows
    FROM asked LEFT JOIN live USING (partition_day) LEFT JOIN staged USING (partition_day)
),
outcomes AS (
    SELECT *,
        CASE run_no WHEN 1 THEN false WHEN 2 THEN second_refused ELSE NOT second_refused AND third_has_rows END
            AS refused,
        old_rows IS NOT NULL AND (partition_day = '20241108' OR run_no = 3 OR NOT second_refused) AS swapped
    FROM runs
)
SELECT run_no, partition_day, refused,
    coalesce(CASE WHEN swapped THEN new_rows END, old_rows, 0) AS live_rows,
    CASE WHEN swapped THEN old_rows ELSE 0 END AS backup_rows
FROM outcomes
