WITH copies AS (
    SELECT * EXCLUDE (place), count(*) FILTER (place = 'live') AS live_copies,
        count(*) FILTER (place = 'staged') AS staged_copies
    FROM (
        SELECT *, 'live' AS place FROM readings SEMI JOIN staged_readings USING (partition_day)
        UNION ALL
        SELECT *, 'staged' FROM staged_readings
    )
    GROUP BY ALL
)
SELECT *,
    CASE WHEN live_copies = 0 THEN 'added' WHEN staged_copies = 0 THEN 'removed' ELSE 'recounted' END AS change_kind
FROM copies
WHERE live_copies <> staged_copies
