-- uses: practice_features, qualifying_results, driver_standings, team_standings, race_results, race_pace
-- uses: refresh_schedule
WITH before_race AS (
    SELECT * REPLACE (
        coalesce(q1_s, 0) AS q1_s, coalesce(q2_s, 0) AS q2_s, coalesce(q3_s, 0) AS q3_s,
        coalesce(p3_num_laps, 0) AS p3_num_laps, coalesce(p3_speedi1_max, 0) AS p3_speedi1_max,
        coalesce(p3_speedi2_max, 0) AS p3_speedi2_max, coalesce(p3_speedfl_max, 0) AS p3_speedfl_max,
        coalesce(p3_speedi1_mean, 0) AS p3_speedi1_mean, coalesce(p3_speedi2_mean, 0) AS p3_speedi2_mean,
        coalesce(p3_speedfl_mean, 0) AS p3_speedfl_mean, coalesce(p3_speedst_mean, 0) AS p3_speedst_mean
    )
    FROM practice_features
    LEFT JOIN qualifying_results USING (seasonyear, eventname, driver)
    LEFT JOIN driver_standings USING (seasonyear, eventname, driver)
    LEFT JOIN team_standings USING (seasonyear, eventname, roundnumber, teamid)
), classified AS (
    SELECT b.*, CASE WHEN r.driver IS NOT NULL THEN 'Race' END AS session,
        r.race_time_s, r.status, r.finished, r.finalposition, r.points
    FROM before_race AS b
    LEFT JOIN race_results AS r
        ON r.seasonyear = b.seasonyear AND r.eventname = b.eventname AND r.driver = b.driver
        AND r.teamid IS NOT DISTINCT FROM b.teamid
), race_dates AS (
    SELECT seasonyear, eventname, eventdate, min(sessiondateutc) AS sessiondateutc
    FROM refresh_schedule
    WHERE session = 'Race'
    GROUP BY ALL
)
SELECT classified.*, race_laptime_s_min, race_num_laps, race_laptime_s_mean,
    classified.race_time_s / nullif(race_num_laps, 0) AS calc_race_avg_laptime,
    replace(replace(lower(eventname), ' ', '_'), '_grand_prix', '') AS eventname_abbr,
    eventdate, sessiondateutc
FROM classified
LEFT JOIN race_pace USING (seasonyear, eventname, driver)
LEFT JOIN race_dates USING (seasonyear, eventname)
