WITH last_rows AS (
    SELECT * FROM invoice_batch WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT *, NULL::VARCHAR AS channel FROM invoice_index ANTI JOIN last_rows USING (id)
UNION ALL
SELECT id, subscriber_id, status, total_cents, issued_at, billing, tags, note, NULL, channel FROM last_rows
