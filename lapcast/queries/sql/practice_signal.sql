-- uses: speed_aggregates, race_results
WITH ranked AS (
    SELECT seasonyear, eventname, session,
        rank() OVER (PARTITION BY seasonyear, eventname, session ORDER BY finalposition) AS by_finish,
        (rank() OVER by_time + count(*) OVER by_time) / 2 AS by_pace
    FROM speed_aggregates JOIN race_results USING (seasonyear, eventname, driver)
    WHERE session IN ('Practice 1', 'Practice 2', 'Practice 3', 'Qualifying') AND laptime_s_min IS NOT NULL
    WINDOW by_time AS (PARTITION BY seasonyear, eventname, session ORDER BY laptime_s_min)
)
SELECT seasonyear, eventname, session, count(*) AS drivers,
    CASE WHEN count(*) >= 3 AND min(by_pace) < max(by_pace) THEN corr(by_pace, by_finish) END AS rank_correlation
FROM ranked
GROUP BY ALL
