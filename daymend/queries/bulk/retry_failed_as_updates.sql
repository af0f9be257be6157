WITH final AS (
    SELECT * FROM bulk_results
    QUALIFY row_number() OVER (PARTITION BY op, seq ORDER BY result_id DESC) = 1
)
SELECT seq, 'update' AS op, 'invoices' AS index_name, b.id,
    subscriber_id, status, total_cents, issued_at, billing, tags, note, channel, http_status, error_type
FROM invoice_batch b JOIN final USING (seq)
WHERE b.id IS NOT NULL AND final.op = 'index' AND NOT ok
