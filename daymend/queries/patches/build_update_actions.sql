WITH objects AS (
    SELECT seq, CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS doc
    FROM invoice_patches
),
patches AS (
    SELECT seq, doc,
        CASE WHEN json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$.id' END AS id
    FROM objects
)
SELECT seq, 'update' AS op, 'invoices' AS index_name, 'invoice' AS doc_type, id,
    '{"doc":' || translate(doc, chr(13) || chr(10), '  ') || ',"doc_as_upsert":false}' AS body,
    len(json_keys(doc))::INTEGER AS member_count,
    len(list_filter(json_type(doc, '$.*'), lambda kind: kind = 'NULL'))::INTEGER AS null_members
FROM patches
WHERE id IS NOT NULL
