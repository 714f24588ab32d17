-- uses: race_results, weekend_bounds
SELECT seasonyear, eventname, driver, count(*) OVER recent AS recent_races,
    avg(finalposition) OVER recent AS mean_finalposition, avg(finished::INT) OVER recent AS finish_rate,
    coalesce(sum(points) OVER recent, 0) AS recent_points
FROM race_results JOIN weekend_bounds USING (seasonyear, eventname)
WHERE race_dateutc IS NOT NULL
WINDOW recent AS (
    PARTITION BY driver ORDER BY race_dateutc, seasonyear, eventname ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
