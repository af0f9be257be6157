WITH loose_index AS (
    SELECT translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') FROM invoice_index
),
ids AS (
    SELECT batch_no, id, count(*) AS n, id IN (SELECT id FROM invoice_index) AS stored,
        translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IN (FROM loose_index)
            AS alike
    FROM invoice_batch
    GROUP BY batch_no, id
)
SELECT batch_no, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_id_rows,
    count(id) AS distinct_ids, count(id) FILTER (n > 1) AS repeated_ids,
    coalesce(max(n) FILTER (id IS NOT NULL), 0) AS most_rows, count(id) FILTER (stored) AS stored_ids,
    count(id) FILTER (NOT stored) AS new_ids, count(id) FILTER (NOT stored AND alike) AS near_miss_ids
FROM ids
GROUP BY batch_no
