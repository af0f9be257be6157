WITH final AS (
    SELECT * FROM bulk_results WHERE op = 'update'
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY result_id DESC) = 1
),
judged AS (
    SELECT seq, batch.id, ok IS TRUE AS applied,
        NOT applied AND error_type IS NOT DISTINCT FROM 'document_missing_exception' AS missing,
        (missing AND http_status = 404 AND final.id IN (SELECT id FROM invoice_batch)) IS TRUE AS to_insert,
        NOT applied AND NOT missing AND (
            http_status IS NULL OR http_status IN (408, 429) OR http_status >= 500 OR error_type = 'request_refused'
        ) IS TRUE AS transient
    FROM invoice_batch AS batch LEFT JOIN final USING (seq)
    WHERE batch.id IS NOT NULL
),
wanted AS (
    SELECT seq FROM judged
    WINDOW same_id AS (PARTITION BY id)
    QUALIFY CASE
        WHEN bool_or(to_insert) OVER same_id AND NOT bool_or(applied) OVER same_id THEN seq = min(seq) OVER same_id
        ELSE (transient OR applied) AND seq >= min(seq) FILTER (transient) OVER same_id
    END
)
SELECT id, * EXCLUDE (id, batch_no) FROM invoice_batch SEMI JOIN wanted USING (seq)
