SELECT partition_day,
    CASE WHEN NOT bool_or(is_live) THEN 'missing_live' WHEN bool_and(is_live) THEN 'kept_original' ELSE 'published' END AS status,
    CASE WHEN bool_or(is_live) THEN coalesce(nullif(count(*) FILTER (NOT is_live), 0), count(*)) ELSE 0 END AS live_rows
FROM (SELECT partition_day, true AS is_live FROM readings UNION ALL SELECT partition_day, false FROM staged_readings)
GROUP BY partition_day
