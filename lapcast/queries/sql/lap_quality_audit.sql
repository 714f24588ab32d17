WITH distinct_laps AS (
    SELECT *, lag(lapnumber) OVER (PARTITION BY seasonyear, eventname, session, driver ORDER BY lapnumber) AS previous
    FROM (SELECT *, count(*) AS copies FROM laps GROUP BY ALL)
)
SELECT seasonyear, eventname, session, sum(copies)::BIGINT AS lap_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (driver IS NULL) AS no_driver,
    count(*) FILTER (coalesce(laptime, 0) <= 0) AS untimed,
    count(*) FILTER (len([s FOR s IN [speedi1, speedi2, speedfl, speedst] IF isnan(s) OR s <= 0]) > 0) AS bad_speed,
    count(*) FILTER (abs(sector1time + sector2time + sector3time - laptime) > 1000000) AS sector_mismatch,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(lapstartdate) > 86400000000) AS late,
    count(*) FILTER (driver IS NOT NULL AND lapnumber > 1 AND previous IS DISTINCT FROM lapnumber - 1) AS after_gap
FROM distinct_laps
GROUP BY ALL
