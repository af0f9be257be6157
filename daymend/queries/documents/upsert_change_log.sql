WITH writes AS (
    SELECT seq, id, unnest(['status', 'total_cents', 'note']) AS field_name,
        unnest([i.status, i.total_cents::VARCHAR, i.note]) AS stored,
        unnest([b.status, b.total_cents::VARCHAR, b.note]) AS new_value
    FROM invoice_batch b JOIN invoice_index i USING (id)
)
SELECT seq, field_name, id,
    CASE WHEN row_number() OVER in_order = 1 THEN stored ELSE lag(new_value) OVER in_order END AS old_value,
    new_value
FROM writes
WINDOW in_order AS (PARTITION BY id, field_name ORDER BY seq)
QUALIFY old_value IS DISTINCT FROM new_value
