-- uses: open_sessions, flatten_session_info, rejected_session_info
WITH work AS (
    SELECT * FROM open_sessions WHERE seasonyear = (SELECT max(seasonyear) FROM open_sessions)
), outcomes AS (
    SELECT seasonyear, eventname, session, 'laps' AS kind, lap_rows AS rows_stored, NULL AS problem FROM work
    UNION ALL
    SELECT seasonyear, eventname, session, 'results', result_rows, NULL
    FROM work
    WHERE session IN ('Qualifying', 'Race')
    UNION ALL
    SELECT seasonyear, eventname, session, 'session_info', least(count(column_name), 1), min(problem)
    FROM work
    LEFT JOIN flatten_session_info USING (seasonyear, eventname, session)
    LEFT JOIN rejected_session_info USING (seasonyear, eventname, session)
    WHERE session = 'Race'
    GROUP BY ALL
)
SELECT * EXCLUDE (problem),
    CASE WHEN rows_stored > 0 THEN 'stored' WHEN problem IS NOT NULL THEN 'failed' ELSE 'empty' END AS status
FROM outcomes
