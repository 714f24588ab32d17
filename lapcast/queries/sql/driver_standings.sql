-- uses: counted_results
SELECT seasonyear, eventname, driver, roundnumber, teamid,
    CASE WHEN points IS NOT NULL THEN coalesce(sum(points) OVER earlier, 0) END AS cum_points_at_qualifiying_team,
    round_even(coalesce(sum(finalposition) OVER earlier, 0) / nullif(roundnumber, 0) * 100, 0) / 100
        AS avg_finalposition_at_qualifying_team,
    round_even(count(*) FILTER (finished) OVER earlier / nullif(roundnumber, 0) * 100, 0) / 100
        AS avg_races_in_points_at_qualifying_team
FROM counted_results
WINDOW earlier AS (
    PARTITION BY seasonyear, driver ORDER BY roundnumber RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
