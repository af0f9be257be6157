WITH numbered AS (
    SELECT batch_no, seq, id, (row_number() OVER (PARTITION BY batch_no ORDER BY seq) - 1) // 500 + 1 AS request_no
    FROM invoice_batch
    WHERE id IS NOT NULL
),
spread AS (SELECT *, count(DISTINCT request_no) OVER (PARTITION BY batch_no, id) AS requests FROM numbered)
SELECT batch_no, request_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS actions,
    count(DISTINCT id) AS distinct_ids, count(DISTINCT id) FILTER (requests > 1) AS racing_ids
FROM spread
GROUP BY batch_no, request_no
