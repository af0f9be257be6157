WITH objects AS (
    SELECT seq, CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS doc
    FROM invoice_patches
),
patches AS (
    SELECT seq, doc,
        CASE WHEN json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$.id' END AS id
    FROM objects
),
writes AS (
    SELECT *, json_type(doc, '$.status') IN ('NULL', 'VARCHAR') AS sets_status,
        json_type(doc, '$.priority') IN ('NULL', 'VARCHAR') AS sets_priority,
        json_type(doc, '$.total_cents') = 'NULL' OR (
            json_type(doc, '$.total_cents') IN ('BIGINT', 'UBIGINT')
            AND try_cast(doc ->> '$.total_cents' AS BIGINT) IS NOT NULL
        ) AS sets_total
    FROM patches
),
last_writers AS (
    SELECT id, arg_max(doc, seq) FILTER (sets_status) AS status_doc,
        arg_max(doc, seq) FILTER (sets_priority) AS priority_doc,
        arg_max(doc, seq) FILTER (sets_total) AS total_cents_doc,
        max(seq) FILTER (sets_status OR sets_priority OR sets_total) AS last_seq
    FROM writes
    GROUP BY id
)
SELECT id,
    CASE WHEN status_doc IS NULL THEN status ELSE status_doc ->> '$.status' END AS status,
    CASE WHEN priority_doc IS NULL THEN priority ELSE priority_doc ->> '$.priority' END AS priority,
    CASE WHEN total_cents_doc IS NULL THEN total_cents ELSE (total_cents_doc ->> '$.total_cents')::BIGINT END
        AS total_cents,
    last_seq
FROM invoice_index LEFT JOIN last_writers USING (id)
