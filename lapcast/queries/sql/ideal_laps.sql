WITH bests AS (
    SELECT seasonyear, eventname, session, driver, min(laptime) FILTER (laptime > 0) AS best,
        min(sector1time) FILTER (sector1time > 0) + min(sector2time) FILTER (sector2time > 0)
            + min(sector3time) FILTER (sector3time > 0) AS ideal
    FROM laps
    WHERE driver IS NOT NULL
    GROUP BY ALL
)
SELECT seasonyear, eventname, session, driver, best / 1e9 AS best_lap_s, ideal / 1e9 AS ideal_lap_s,
    (best - min(best) OVER field) / 1e9 AS gap_to_best_s,
    CASE WHEN ideal IS NOT NULL THEN rank() OVER (field ORDER BY ideal NULLS LAST)::INT END AS ideal_rank
FROM bests
WINDOW field AS (PARTITION BY seasonyear, eventname, session)
