WITH marked AS (
    SELECT *,
        row_number() OVER by_lap = 1 OR pitouttime IS NOT NULL AS opens_stint,
        CASE WHEN lag(lapnumber) OVER by_lap = lapnumber - 1 THEN pitouttime - lag(pitintime) OVER by_lap END AS stop,
        CASE WHEN lapnumber > 1 AND laptime > 0 AND pitouttime IS NULL AND pitintime IS NULL THEN laptime / 1e9 END
            AS clean
    FROM (SELECT DISTINCT * FROM laps WHERE session = 'Race' AND driver IS NOT NULL)
    WINDOW by_lap AS (PARTITION BY seasonyear, eventname, driver ORDER BY lapnumber)
), numbered AS (
    SELECT *, count_if(opens_stint) OVER (PARTITION BY seasonyear, eventname, driver ORDER BY lapnumber)::INT AS stint
    FROM marked
)
SELECT seasonyear, eventname, driver, stint, min(lapnumber) AS first_lap, max(lapnumber) AS last_lap,
    count(*) AS lap_count, first(stop ORDER BY lapnumber) / 1e9 AS pit_s,
    count(clean) AS clean_laps, avg(clean) AS mean_laptime_s,
    CASE WHEN count(clean) >= 3 THEN regr_slope(clean, lapnumber) END AS loss_per_lap_s
FROM numbered
GROUP BY ALL
