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
),
effective AS (
    SELECT * FROM checked
    WHERE id IS NOT NULL AND len(bad_fields) = 0
    QUALIFY id IN (SELECT id FROM invoice_index) OR seq = min(seq) OVER (PARTITION BY id)
),
last_writers AS (
    SELECT id,
        arg_max(doc, seq) FILTER (json_exists(doc, '$.status')) AS status_doc,
        arg_max(doc, seq) FILTER (json_exists(doc, '$.total_cents')) AS total_cents_doc,
        arg_max(doc, seq) FILTER (json_exists(doc, '$.billing')) AS billing_doc,
        arg_max(doc, seq) FILTER (json_exists(doc, '$.tags')) AS tags_doc,
        arg_max(doc, seq) FILTER (json_exists(doc, '$.note')) AS note_doc,
        arg_max(doc, seq) FILTER (json_exists(doc, '$.priority')) AS priority_doc,
        arg_max(doc, seq) FILTER (json_exists(doc, '$.billing.city') OR json_type(doc, '$.billing') = 'NULL')
            AS city_doc,
        arg_max(doc, seq) FILTER (json_exists(doc, '$.billing.postcode') OR json_type(doc, '$.billing') = 'NULL')
            AS postcode_doc,
        arg_max(doc, seq) FILTER (json_exists(doc, '$.billing.tariff') OR json_type(doc, '$.billing') = 'NULL')
            AS tariff_doc
    FROM effective
    GROUP BY id
)
SELECT id, subscriber_id,
    CASE WHEN status_doc IS NULL THEN status ELSE status_doc ->> '$.status' END AS status,
    CASE WHEN total_cents_doc IS NULL THEN total_cents ELSE (total_cents_doc ->> '$.total_cents')::BIGINT END
        AS total_cents,
    issued_at,
    CASE WHEN coalesce(json_type(billing_doc, '$.billing') = 'OBJECT', billing IS NOT NULL) THEN {
        'city': CASE WHEN city_doc IS NULL THEN billing.city ELSE city_doc ->> '$.billing.city' END,
        'postcode': CASE WHEN postcode_doc IS NULL THEN billing.postcode ELSE postcode_doc ->> '$.billing.postcode' END,
        'tariff': CASE WHEN tariff_doc IS NULL THEN billing.tariff ELSE tariff_doc ->> '$.billing.tariff' END
    } END AS billing,
    CASE WHEN tags_doc IS NULL THEN tags ELSE from_json(tags_doc -> '$.tags', '["VARCHAR"]') END AS tags,
    CASE WHEN note_doc IS NULL THEN note ELSE note_doc ->> '$.note' END AS note,
    CASE WHEN priority_doc IS NULL THEN priority ELSE priority_doc ->> '$.priority' END AS priority
FROM invoice_index FULL JOIN last_writers USING (id)
