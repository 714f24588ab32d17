SELECT seasonyear, eventname, abbreviation AS driver, teamid,
    row_number() OVER down_the_order::INT AS finalposition,
    CASE WHEN time IS NOT NULL THEN sum(time) OVER down_the_order / 1e9 END AS race_time_s,
    status, status IS NOT DISTINCT FROM 'Finished' AS finished, if(isnan(points), NULL, points) AS points
FROM (SELECT DISTINCT * FROM session_results WHERE session = 'Race')
WINDOW down_the_order AS (PARTITION BY seasonyear, eventname ORDER BY result_order, abbreviation)
