-- uses: speed_aggregates
WITH p1 AS (
    SELECT seasonyear, eventname, driver, COLUMNS('^.*_.*$') AS 'p1_\0'
    FROM speed_aggregates WHERE session = 'Practice 1'
), p2 AS (
    SELECT seasonyear, eventname, driver, COLUMNS('^.*_.*$') AS 'p2_\0'
    FROM speed_aggregates WHERE session = 'Practice 2'
), p3 AS (
    SELECT seasonyear, eventname, driver, COLUMNS('^.*_.*$') AS 'p3_\0'
    FROM speed_aggregates WHERE session = 'Practice 3'
)
SELECT *
FROM p1
LEFT JOIN p2 USING (seasonyear, eventname, driver)
LEFT JOIN p3 USING (seasonyear, eventname, driver)
