-- uses: scheduled_sessions
SELECT seasonyear, eventname, session, session IN ('Qualifying', 'Race') AS results_due,
    coalesce(landed_laps, 0) AS lap_rows,
    CASE WHEN results_due THEN coalesce(landed_results, 0) ELSE 0 END AS result_rows
FROM scheduled_sessions
LEFT JOIN (SELECT seasonyear, eventname, session, count(*) AS landed_laps FROM laps GROUP BY ALL)
    USING (seasonyear, eventname, session)
LEFT JOIN (SELECT seasonyear, eventname, session, count(*) AS landed_results FROM session_results GROUP BY ALL)
    USING (seasonyear, eventname, session)
WHERE sessiondateutc < TIMESTAMPTZ '2024-10-20 00:00:00+00' AND eventformat IS DISTINCT FROM 'testing'
