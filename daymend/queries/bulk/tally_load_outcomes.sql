WITH final AS (
    SELECT * FROM bulk_results
    QUALIFY row_number() OVER (PARTITION BY op, seq ORDER BY result_id DESC) = 1
),
first_rows AS (SELECT batch_no, id, min(seq) AS first_seq FROM invoice_batch GROUP BY batch_no, id),
classified AS (
    SELECT op, b.batch_no,
        CASE
            WHEN ok THEN 'applied'
            WHEN op <> 'update' OR error_type IS DISTINCT FROM 'document_missing_exception' THEN 'failed'
            WHEN http_status IS DISTINCT FROM 404 THEN 'ignored'
            WHEN first_seq IS NOT NULL THEN 'insert'
            ELSE 'orphan'
        END AS outcome
    FROM final
    LEFT JOIN invoice_batch b ON b.seq = final.seq
    LEFT JOIN first_rows f ON f.batch_no = b.batch_no AND f.id = final.id
)
SELECT op, batch_no, count(*) AS actions,
    count(*) FILTER (outcome = 'applied') AS succeeded,
    count(*) FILTER (outcome = 'insert') AS to_insert,
    count(*) FILTER (outcome = 'ignored') AS ignored,
    count(*) FILTER (outcome IN ('failed', 'orphan')) AS failed,
    succeeded + to_insert AS indexed,
    failed > 0 AS error_occurred
FROM classified
GROUP BY op, batch_no
