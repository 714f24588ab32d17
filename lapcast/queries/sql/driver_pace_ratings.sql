-- uses: qualifying_results
WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, seasonyear, eventname, driver, ln(qtime_s) AS y, 0::DOUBLE AS rating
    FROM qualifying_results
    WHERE qtime_s > 0
    UNION ALL
    SELECT sweep + 1, seasonyear, eventname, driver, y, avg(y - level) OVER (PARTITION BY driver)
    FROM (SELECT *, avg(y - rating) OVER (PARTITION BY seasonyear, eventname) AS level FROM sweeps WHERE sweep < 10)
)
SELECT driver, count(*) AS events, exp(avg(rating)) AS pace_factor FROM sweeps WHERE sweep = 10 GROUP BY ALL
