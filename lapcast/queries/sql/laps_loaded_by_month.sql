-- uses: newest_exported_laps
WITH exported AS (
    SELECT DISTINCT e.seasonyear, e.eventname, e.session, date_trunc('month', landed_at) AS replaced_in
    FROM lap_exports AS e SEMI JOIN newest_exported_laps USING (export_id)
),
final AS (
    SELECT seasonyear, eventname, session, laptime
    FROM laps LEFT JOIN exported USING (seasonyear, eventname, session)
    WHERE replaced_in IS NULL OR date_trunc('month', landed_at) > replaced_in
    UNION ALL
    SELECT seasonyear, eventname, session, laptime FROM newest_exported_laps
)
SELECT seasonyear, count(DISTINCT (eventname, session)) AS sessions, count(*) AS lap_rows,
    avg(laptime) / 1e9 AS mean_laptime_s, count(*) AS stored_rows
FROM final
GROUP BY seasonyear
