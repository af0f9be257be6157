WITH sent AS (SELECT seq, id AS sent_id FROM invoice_batch WHERE id IS NOT NULL),
answered AS (
    SELECT *, count(DISTINCT result_id) OVER (PARTITION BY seq) AS n
    FROM bulk_results
    WHERE op = 'index'
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY result_id DESC) = 1
)
SELECT seq,
    CASE
        WHEN sent_id IS NULL THEN 'stray'
        WHEN n IS NULL THEN 'unanswered'
        WHEN id <> sent_id THEN 'id_mismatch'
        WHEN ok THEN 'done'
        WHEN http_status = 429 THEN 'throttled'
        ELSE 'failed'
    END AS load_state,
    sent_id, id AS echoed_id, coalesce(n, 0) AS results, http_status, error_type
FROM sent FULL JOIN answered USING (seq)
