WITH shown AS (
    SELECT acct_session_id FROM readings WHERE timestamp_s = 1731067806 ORDER BY acct_session_id NULLS FIRST LIMIT 50
)
FROM readings SEMI JOIN shown USING (acct_session_id)
