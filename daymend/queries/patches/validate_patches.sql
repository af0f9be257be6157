WITH objects AS (
    SELECT seq, CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS doc
    FROM invoice_patches
),
patches AS (
    SELECT seq, doc,
        CASE WHEN json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$.id' END AS id
    FROM objects
),
checked AS (
    SELECT *, list_filter([
        CASE WHEN NOT (coalesce(json_type(doc, '$.billing'), 'NULL') IN ('NULL', 'OBJECT')
            AND coalesce(json_type(doc, '$.billing.city'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(doc, '$.billing.postcode'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(doc, '$.billing.tariff'), 'NULL') IN ('NULL', 'VARCHAR')) THEN 'billing' END,
        CASE WHEN NOT coalesce(json_type(doc, '$.note'), 'NULL') IN ('NULL', 'VARCHAR') THEN 'note' END,
        CASE WHEN NOT coalesce(json_type(doc, '$.priority'), 'NULL') IN ('NULL', 'VARCHAR') THEN 'priority' END,
        CASE WHEN NOT coalesce(json_type(doc, '$.status'), 'NULL') IN ('NULL', 'VARCHAR') THEN 'status' END,
        CASE WHEN json_type(doc, '$.tags') <> 'NULL' AND NOT (json_type(doc, '$.tags') = 'ARRAY'
            AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.tags[*]'))) THEN 'tags' END,
        CASE WHEN json_type(doc, '$.total_cents') <> 'NULL' AND NOT (
            json_type(doc, '$.total_cents') IN ('BIGINT', 'UBIGINT')
            AND try_cast(doc ->> '$.total_cents' AS BIGINT) IS NOT NULL) THEN 'total_cents' END
    ], lambda name: name IS NOT NULL) AS bad_fields
    FROM patches
)
SELECT seq,
    CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN id IS NULL THEN 'bad_id'
        WHEN len(bad_fields) > 0 THEN 'bad_field'
        ELSE 'valid'
    END AS verdict,
    id,
    CASE WHEN doc IS NOT NULL THEN bad_fields END AS bad_fields,
    list_sort(list_filter(
        json_keys(doc),
        lambda name: name NOT IN ('id', 'status', 'priority', 'note', 'total_cents', 'tags', 'billing')
    )) AS unknown_fields
FROM checked
