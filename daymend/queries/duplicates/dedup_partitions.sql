SELECT partition_day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
FROM (SELECT *, count(*) AS copies FROM readings GROUP BY ALL)
GROUP BY partition_day
