SELECT id, seq, subscriber_id, status, total_cents, issued_at, billing, tags, note, channel,
    count(*) OVER (PARTITION BY id) AS batch_rows
FROM invoice_batch ANTI JOIN invoice_index USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
