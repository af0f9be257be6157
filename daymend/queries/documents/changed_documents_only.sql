WITH last_rows AS (
    SELECT * FROM invoice_batch WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT b.id, b.seq, CASE WHEN i.id IS NULL THEN 'new' ELSE 'changed' END AS change_kind,
    CASE WHEN i.id IS NOT NULL THEN list_filter([
        CASE WHEN b.billing IS DISTINCT FROM i.billing THEN 'billing' END,
        CASE WHEN b.channel IS DISTINCT FROM NULL THEN 'channel' END,
        CASE WHEN b.issued_at IS DISTINCT FROM i.issued_at THEN 'issued_at' END,
        CASE WHEN b.note IS DISTINCT FROM i.note THEN 'note' END,
        CASE WHEN b.status IS DISTINCT FROM i.status THEN 'status' END,
        CASE WHEN b.subscriber_id IS DISTINCT FROM i.subscriber_id THEN 'subscriber_id' END,
        CASE WHEN b.tags IS DISTINCT FROM i.tags THEN 'tags' END,
        CASE WHEN b.total_cents IS DISTINCT FROM i.total_cents THEN 'total_cents' END
    ], lambda name: name IS NOT NULL) END AS changed_fields,
    b.subscriber_id, b.status, b.total_cents, b.issued_at, b.billing, b.tags, b.note, b.channel
FROM last_rows b LEFT JOIN invoice_index i ON i.id = b.id
WHERE i.id IS NULL OR len(changed_fields) > 0
