-- uses: counted_results
SELECT seasonyear, roundnumber, teamid, count(DISTINCT eventname) AS events, count(*) AS cars,
    coalesce(sum(points), 0) AS points, avg(finalposition) AS mean_finalposition
FROM counted_results
WHERE teamid IS NOT NULL
GROUP BY ALL
