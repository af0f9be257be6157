SELECT date_trunc('hour', logged_at) AS hour_start, op, count(*) AS replies,
    count(*) FILTER (ok) AS succeeded,
    count(*) FILTER (NOT ok AND http_status = 429) AS throttled,
    count(*) FILTER (NOT ok AND http_status = 404 AND error_type = 'document_missing_exception') AS missing,
    replies - succeeded - throttled - missing AS other_errors
FROM (SELECT DISTINCT * FROM bulk_results)
GROUP BY hour_start, op
