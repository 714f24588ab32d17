WITH ranked AS (
    SELECT seasonyear, eventname, driver, lapnumber, rank() OVER by_end::INT AS running_position,
        (ended - min(ended) OVER by_end) / 1e6 AS gap_to_leader_s
    FROM (
        SELECT DISTINCT seasonyear, eventname, driver, lapnumber, epoch_us(lapstartdate) + laptime // 1000 AS ended
        FROM laps
        WHERE session = 'Race' AND driver IS NOT NULL AND lapstartdate IS NOT NULL AND laptime > 0
    )
    WINDOW by_end AS (PARTITION BY seasonyear, eventname, lapnumber ORDER BY ended)
)
SELECT ranked.*, position_before - running_position AS places_gained
FROM ranked
LEFT JOIN (
    SELECT seasonyear, eventname, driver, lapnumber + 1 AS lapnumber, running_position AS position_before FROM ranked
) USING (seasonyear, eventname, driver, lapnumber)
