WITH last_rows AS (
    SELECT * FROM invoice_batch WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
first_rows AS (
    SELECT * FROM invoice_batch WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT i.*, NULL::VARCHAR AS channel FROM invoice_index i ANTI JOIN last_rows USING (id)
UNION ALL
SELECT id, b.subscriber_id, b.status, b.total_cents, b.issued_at, b.billing, b.tags, b.note, i.priority, b.channel
FROM invoice_index i JOIN last_rows b USING (id)
UNION ALL
SELECT id, subscriber_id, status, total_cents, issued_at, billing, tags, note, NULL, channel
FROM first_rows ANTI JOIN invoice_index USING (id)
