-- uses: race_results
WITH totals AS (
    SELECT seasonyear, kind, competitor, count(DISTINCT eventname) AS races, coalesce(sum(points), 0) AS points,
        count(*) FILTER (finalposition = 1) AS wins, count(*) FILTER (finalposition <= 3) AS podiums
    FROM (SELECT *, unnest(['driver', 'team']) AS kind, unnest([driver, teamid]) AS competitor FROM race_results)
    WHERE competitor IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY seasonyear, kind ORDER BY points DESC, wins DESC) AS season_rank FROM totals
