-- uses: first_session_files
SELECT seasonyear, eventname, session, eventformat, sessiondateutc,
    laps_at IS NOT NULL AS lap_file_exist,
    results_at IS NOT NULL AS session_results_exist,
    lap_file_exist AND (session_results_exist OR session NOT IN ('Qualifying', 'Race')) AS all_files_exist
FROM first_session_files
