-- uses: scheduled_sessions, storage_paths
SELECT seasonyear, eventname, session, eventformat, sessiondateutc,
    min(modified_at) FILTER (ends_with(path, '_laps.parquet')) AS laps_at,
    min(modified_at) FILTER (ends_with(path, '_results.parquet')) AS results_at
FROM scheduled_sessions
JOIN storage_paths USING (seasonyear, eventname, session)
LEFT JOIN (SELECT *, array_to_string(string_split(path, '/')[:-2][:4], '/') AS folder FROM lake_files)
    ON folder = concat_ws('/', 'raw', seasonyear, event_slug, session_slug)
GROUP BY ALL
