WITH final AS (
    SELECT * FROM bulk_results
    QUALIFY row_number() OVER (PARTITION BY op, seq ORDER BY result_id DESC) = 1
),
first_rows AS (SELECT id, min(seq) AS first_seq FROM invoice_batch GROUP BY id),
classified AS (
    SELECT final.*, first_seq,
        CASE
            WHEN ok THEN 'applied'
            WHEN op <> 'update' OR error_type IS DISTINCT FROM 'document_missing_exception' THEN 'failed'
            WHEN http_status IS DISTINCT FROM 404 THEN 'ignored'
            WHEN first_seq IS NOT NULL THEN 'insert'
            ELSE 'orphan'
        END AS outcome
    FROM final LEFT JOIN first_rows USING (id)
)
SELECT op, seq, id, ok, http_status, error_type, outcome,
    CASE WHEN outcome = 'insert' THEN first_seq END AS insert_seq
FROM classified
