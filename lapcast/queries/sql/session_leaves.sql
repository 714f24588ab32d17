WITH RECURSIVE nodes AS (
    SELECT DISTINCT seasonyear, eventname, session, '' AS path, payload::JSON AS node
    FROM session_info
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
    UNION ALL
    SELECT seasonyear, eventname, session,
        path || '.' || unnest(json_keys(node)), coalesce(unnest(json_extract(node, '$.*')), 'null')
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT seasonyear, eventname, session,
    lower(regexp_replace(regexp_replace(path, '[\t-\r\x{85}\p{Z}]+', '_', 'g'), '\W', '', 'g')) AS column_name,
    node ->> '$' AS leaf_value
FROM nodes
WHERE json_type(node) != 'OBJECT'
