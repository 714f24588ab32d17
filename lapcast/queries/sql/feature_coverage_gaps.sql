-- uses: weekend_bounds
WITH driven AS (
    SELECT seasonyear, eventname, driver, list(DISTINCT session) AS drove
    FROM laps
    WHERE driver IS NOT NULL
    GROUP BY ALL
), classified AS (
    SELECT seasonyear, eventname, abbreviation AS driver, list(session) AS placed FROM session_results GROUP BY ALL
)
SELECT seasonyear, eventname, driver,
    coalesce(started, false) AS event_started,
    coalesce('Practice 1' IN drove, false) AS has_practice_1,
    coalesce('Qualifying' IN placed, false) AS has_qualifying,
    coalesce('Race' IN drove, false) AS has_race_laps,
    coalesce('Race' IN placed, false) AS has_race_result
FROM (FROM driven FULL JOIN classified USING (seasonyear, eventname, driver))
LEFT JOIN weekend_bounds USING (seasonyear, eventname)
WHERE NOT (event_started AND has_practice_1 AND has_qualifying AND has_race_laps AND has_race_result)
