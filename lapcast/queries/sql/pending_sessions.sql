-- uses: open_sessions
SELECT * EXCLUDE (lap_rows, result_rows)
FROM open_sessions
WHERE seasonyear = (SELECT max(seasonyear) FROM open_sessions)
