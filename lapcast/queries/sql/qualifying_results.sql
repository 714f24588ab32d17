SELECT seasonyear, eventname, abbreviation AS driver, q1 / 1e9 AS q1_s, q2 / 1e9 AS q2_s, q3 / 1e9 AS q3_s,
    coalesce(q3_s, q2_s, q1_s) AS qtime_s,
    row_number() OVER (PARTITION BY seasonyear, eventname ORDER BY result_order, abbreviation)::INT AS startingposition
FROM (SELECT DISTINCT * FROM session_results WHERE session = 'Qualifying')
