-- uses: newest_exported_laps
WITH final AS (
    SELECT seasonyear, eventname, session, 'kept' AS action, NULL AS export_id, driver, laptime
    FROM laps ANTI JOIN newest_exported_laps USING (seasonyear, eventname, session)
    UNION ALL
    SELECT seasonyear, eventname, session, 'replaced', export_id, driver, laptime
    FROM newest_exported_laps SEMI JOIN laps USING (seasonyear, eventname, session)
    UNION ALL
    SELECT seasonyear, eventname, session, 'added', export_id, driver, laptime
    FROM newest_exported_laps ANTI JOIN laps USING (seasonyear, eventname, session)
)
SELECT seasonyear, eventname, session, action, export_id,
    count(*) AS lap_rows, count(DISTINCT driver) AS drivers, min(laptime) / 1e9 AS best_laptime_s
FROM final
GROUP BY ALL
