SELECT DISTINCT result_id, seq, op, attempt, http_status, error_type, b.id, batch_no
FROM bulk_results r JOIN invoice_batch b USING (seq)
WHERE NOT ok AND b.id IS NOT NULL
