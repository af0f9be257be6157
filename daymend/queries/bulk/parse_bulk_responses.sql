WITH responses AS (
    SELECT response_id,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload, '$.items') = 'ARRAY' THEN payload -> '$.items[*]' END
        END AS items
    FROM bulk_responses
),
items AS (
    SELECT response_id, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM responses
    UNION ALL
    SELECT response_id, 0, NULL FROM responses WHERE items IS NULL
),
replies AS (
    SELECT response_id, item_no,
        CASE WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.*') = ['OBJECT'] THEN json_keys(item)[1] END AS op,
        CASE WHEN op IS NOT NULL THEN (item -> '$.*')[1] END AS reply
    FROM items
)
SELECT response_id, item_no::INTEGER AS item_no, op,
    CASE WHEN json_type(reply, '$._index') = 'VARCHAR' THEN reply ->> '$._index' END AS index_name,
    CASE WHEN json_type(reply, '$._id') = 'VARCHAR' THEN reply ->> '$._id' END AS id,
    CASE WHEN json_type(reply, '$.status') IN ('BIGINT', 'UBIGINT') THEN try_cast(reply ->> '$.status' AS INTEGER) END
        AS http_status,
    CASE WHEN json_type(reply, '$.error.type') = 'VARCHAR' THEN reply ->> '$.error.type' END AS error_type,
    coalesce(http_status BETWEEN 200 AND 299, false) AS ok
FROM replies
