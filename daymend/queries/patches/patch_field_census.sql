WITH RECURSIVE members AS (
    SELECT seq, '' AS member_path, CASE WHEN json_valid(doc) THEN doc::JSON END AS value FROM invoice_patches
    UNION ALL
    SELECT seq, member_path || step, value -> step
    FROM (
        SELECT *, '/' || replace(replace(unnest(json_keys(value)), '~', '~0'), '/', '~1') AS step
        FROM members
        WHERE json_type(value) = 'OBJECT'
    )
)
SELECT member_path,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(coalesce(json_type(value), 'NULL'))
    END AS json_type,
    count(*) AS patches, min(seq) AS first_seq, max(seq) AS last_seq
FROM members
WHERE member_path <> ''
GROUP BY 1, 2
