WITH used AS (
    SELECT b.id, i.id IS NOT NULL AS was_stored, i.priority, max(seq) AS replace_seq,
        CASE WHEN i.id IS NULL THEN min(seq) ELSE max(seq) END AS upsert_seq
    FROM invoice_batch b LEFT JOIN invoice_index i ON i.id = b.id
    WHERE b.id IS NOT NULL
    GROUP BY b.id, i.id, i.priority
)
SELECT used.id, was_stored, replace_seq, upsert_seq,
    list_filter([
        CASE WHEN r.billing IS DISTINCT FROM u.billing THEN 'billing' END,
        CASE WHEN r.channel IS DISTINCT FROM u.channel THEN 'channel' END,
        CASE WHEN r.issued_at IS DISTINCT FROM u.issued_at THEN 'issued_at' END,
        CASE WHEN r.note IS DISTINCT FROM u.note THEN 'note' END,
        CASE WHEN priority IS DISTINCT FROM NULL THEN 'priority' END,
        CASE WHEN r.status IS DISTINCT FROM u.status THEN 'status' END,
        CASE WHEN r.subscriber_id IS DISTINCT FROM u.subscriber_id THEN 'subscriber_id' END,
        CASE WHEN r.tags IS DISTINCT FROM u.tags THEN 'tags' END,
        CASE WHEN r.total_cents IS DISTINCT FROM u.total_cents THEN 'total_cents' END
    ], lambda name: name IS NOT NULL) AS differing_fields
FROM used JOIN invoice_batch r ON r.seq = replace_seq JOIN invoice_batch u ON u.seq = upsert_seq
WHERE len(differing_fields) > 0
