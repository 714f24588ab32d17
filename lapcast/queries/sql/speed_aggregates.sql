SELECT seasonyear, eventname, session, driver,
    min(laptime / 1e9) AS laptime_s_min,
    max(lapnumber) AS num_laps,
    max(if(isnan(speedi1), NULL, speedi1)) AS speedi1_max,
    max(if(isnan(speedi2), NULL, speedi2)) AS speedi2_max,
    max(if(isnan(speedfl), NULL, speedfl)) AS speedfl_max,
    max(if(isnan(speedst), NULL, speedst)) AS speedst_max,
    avg(laptime) / 1e9 AS laptime_s_mean,
    avg(if(isnan(speedi1), NULL, speedi1)) AS speedi1_mean,
    avg(if(isnan(speedi2), NULL, speedi2)) AS speedi2_mean,
    avg(if(isnan(speedfl), NULL, speedfl)) AS speedfl_mean,
    avg(if(isnan(speedst), NULL, speedst)) AS speedst_mean
FROM laps
WHERE driver IS NOT NULL
GROUP BY ALL
