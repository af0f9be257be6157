SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS id_position,
    'index' AS op, 'invoices' AS index_name,
    subscriber_id, status, total_cents, issued_at, billing, tags, note, channel
FROM invoice_batch
WHERE id IS NOT NULL
