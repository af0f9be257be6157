WITH actions AS (
    SELECT *, seq IN (SELECT seq FROM bulk_results WHERE op = 'index' AND ok) AS effective
    FROM invoice_batch
    WHERE id IS NOT NULL
),
applied AS (
    SELECT * FROM actions WHERE effective QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
documents AS (
    SELECT *, NULL::VARCHAR AS channel, NULL::BIGINT AS applied_seq FROM invoice_index ANTI JOIN applied USING (id)
    UNION ALL
    SELECT id, subscriber_id, status, total_cents, issued_at, billing, tags, note, NULL, channel, seq FROM applied
)
SELECT *, id IN (SELECT id FROM actions GROUP BY id HAVING NOT arg_max(effective, seq)) AS stale
FROM documents
