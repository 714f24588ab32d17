-- uses: race_results, qualifying_results
WITH cars AS (FROM race_results LEFT JOIN qualifying_results USING (seasonyear, eventname, driver))
SELECT seasonyear, teamid, me.driver, count(DISTINCT eventname) AS shared_races,
    count(*) FILTER (mate.finalposition > me.finalposition) AS race_ahead,
    count(*) FILTER (mate.finalposition < me.finalposition) AS race_behind,
    count(*) FILTER (mate.startingposition > me.startingposition) AS qualifying_ahead,
    count(*) FILTER (mate.startingposition < me.startingposition) AS qualifying_behind
FROM cars AS me JOIN cars AS mate USING (seasonyear, eventname, teamid)
WHERE me.driver != mate.driver
GROUP BY ALL
