WITH distinct_rows AS (
    SELECT *, count(*) AS copies, coalesce(greatest(input_counter, output_counter), 0) >= 900 AS fails
    FROM readings
    GROUP BY ALL
),
days AS (
    SELECT partition_day, sum(copies)::BIGINT AS rows_in, count(*) AS different,
        count(*) FILTER (fails) AS over_limit,
        count(DISTINCT (device_id, session_key, timestamp_s)) FILTER (NOT fails) AS rows_out,
        max(copies) AS most_copies
    FROM distinct_rows
    GROUP BY partition_day
)
SELECT partition_day, rows_in, rows_in - different AS exact_copies, over_limit,
    different - over_limit - rows_out AS key_repeats, rows_out, most_copies
FROM days
