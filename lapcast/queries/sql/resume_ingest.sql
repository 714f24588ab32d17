-- uses: due_sessions
SELECT seasonyear, eventname, session, lap_rows, result_rows,
    lap_rows > 0 AND (result_rows > 0 OR NOT results_due) AS complete,
    lap_rows = 0 OR results_due AS pending_at_restart
FROM due_sessions
