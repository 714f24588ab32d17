-- uses: due_sessions, session_completeness
SELECT seasonyear, eventname, session, sessiondateutc, NOT lap_file_exist AS needs_laps,
    results_due AND NOT session_results_exist AS needs_results, lap_rows, result_rows
FROM due_sessions JOIN session_completeness USING (seasonyear, eventname, session)
WHERE NOT all_files_exist
