WITH final AS (
    SELECT * FROM bulk_results WHERE op = 'index'
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY result_id DESC) = 1
),
lost AS (
    SELECT seq FROM invoice_batch AS batch LEFT JOIN final USING (seq)
    WHERE batch.id IS NOT NULL
    QUALIFY ok IS NOT TRUE
        AND (http_status IS NULL OR http_status IN (408, 429) OR http_status >= 500 OR error_type = 'request_refused')
        AND coalesce(seq > max(seq) FILTER (ok) OVER (PARTITION BY batch.id), true)
)
SELECT id, * EXCLUDE (id, batch_no) FROM invoice_batch SEMI JOIN lost USING (seq)
