WITH arguments AS (
    SELECT request_id, coalesce(nullif(day_arg, ''), '20250128') AS day_text,
        coalesce(nullif(limit_arg, ''), '900') AS limit_text,
        CASE
            WHEN NOT regexp_full_match(day_text, '[0-9]{8}') OR day_text LIKE '0000%'
                OR try_strptime(day_text, '%Y%m%d') IS NULL THEN 'bad_day'
            WHEN NOT regexp_full_match(limit_text, '-?[0-9]{1,18}') THEN 'bad_limit'
        END AS fault
    FROM repair_requests
),
valid AS (
    SELECT request_id,
        CASE WHEN request_id = max(request_id) OVER (PARTITION BY day_text) THEN 'written' ELSE 'superseded' END
            AS status,
        day_text, try_cast(limit_text AS BIGINT) AS counter_limit
    FROM arguments
    WHERE fault IS NULL
)
SELECT request_id, status, day_text AS partition_day, counter_limit,
    count(r.partition_day) AS rows_before,
    count(r.partition_day) FILTER (
        coalesce(input_counter, 0) < counter_limit AND coalesce(output_counter, 0) < counter_limit
    ) AS rows_after
FROM valid LEFT JOIN readings r ON r.partition_day = day_text
GROUP BY request_id, status, day_text, counter_limit
UNION ALL
SELECT request_id, fault, NULL, NULL, NULL, NULL FROM arguments WHERE fault IS NOT NULL
