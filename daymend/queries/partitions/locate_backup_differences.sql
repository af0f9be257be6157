WITH judged AS (SELECT *, coalesce(input_counter, 0) < 900 AND coalesce(output_counter, 0) < 900 AS passes FROM readings)
SELECT * EXCLUDE (passes), count(*) AS source_copies, 0::BIGINT AS copy_copies
FROM judged
WHERE NOT passes AND partition_day IN (SELECT partition_day FROM judged WHERE passes)
GROUP BY ALL
