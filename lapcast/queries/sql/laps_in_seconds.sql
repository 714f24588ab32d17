SELECT seasonyear, eventname, session, driver, lapnumber,
    laptime / 1e9 AS laptime_s, pitouttime / 1e9 AS pitouttime_s, pitintime / 1e9 AS pitintime_s,
    sector1time / 1e9 AS sector1time_s, sector2time / 1e9 AS sector2time_s, sector3time / 1e9 AS sector3time_s
FROM laps
