-- uses: build_features
SELECT seasonyear, eventname, driver, eventdate, coalesce(qtime_s, 0) AS qtime_s,
    unnest([
        'race_time_s', 'points', 'race_laptime_s_min', 'race_laptime_s_mean', 'calc_race_avg_laptime', 'finished',
        'finalposition'
    ]) AS target_column,
    unnest([
        race_time_s, points, race_laptime_s_min, race_laptime_s_mean, calc_race_avg_laptime, finished::DOUBLE,
        finalposition
    ]) AS target
FROM build_features
WHERE eventdate IS NOT NULL
