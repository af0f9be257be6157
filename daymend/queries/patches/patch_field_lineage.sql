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
    SELECT id, seq, field_name,
        json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) = 'NULL' AS clears
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM patches WHERE id IS NOT NULL)
    WHERE field_name <> 'id'
)
SELECT id, field_name, count(*) AS times_supplied, count(*) FILTER (clears) AS times_cleared,
    min(seq) AS first_seq, max(seq) AS last_seq, arg_max(clears, seq) AS ends_null
FROM writes
GROUP BY id, field_name
