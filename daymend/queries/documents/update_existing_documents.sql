WITH last_rows AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS updates FROM invoice_batch
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT *, 0::BIGINT AS updates FROM invoice_index ANTI JOIN last_rows USING (id)
UNION ALL
SELECT i.* REPLACE (b.status AS status, b.total_cents AS total_cents, b.tags AS tags), b.updates
FROM invoice_index i JOIN last_rows b ON b.id = i.id
