WITH RECURSIVE pairs AS (
    SELECT DISTINCT device_id, acct_session_id, session_key
    FROM readings
    WHERE device_id IS NOT NULL AND acct_session_id IS NOT NULL AND session_key IS NOT NULL
),
links AS (
    SELECT DISTINCT device_id, a.acct_session_id AS source, b.acct_session_id AS target
    FROM pairs a JOIN pairs b USING (device_id, session_key)
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.device_id, r.source, l.target
    FROM reachable r JOIN links l ON l.device_id = r.device_id AND l.source = r.target
),
members AS (SELECT device_id, source AS acct_session_id, min(target) AS group_id FROM reachable GROUP BY ALL),
sizes AS (
    SELECT device_id, group_id, count(DISTINCT acct_session_id) AS group_sessions,
        count(DISTINCT session_key) AS group_handles
    FROM members JOIN pairs USING (device_id, acct_session_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (device_id, group_id)
