-- uses: counted_results, team_round_totals
SELECT entry.seasonyear, eventname, entry.teamid, entry.roundnumber,
    round_even(coalesce(sum(points), 0) / nullif(entry.roundnumber, 0) * 100, 0) / 100 AS avg_points_at_qualifying,
    round_even(
        coalesce(sum(mean_finalposition ORDER BY earlier.roundnumber), 0) / nullif(entry.roundnumber, 0) * 100, 0
    ) / 100 AS avg_finalposition_at_qualifying
FROM (SELECT DISTINCT seasonyear, eventname, teamid, roundnumber FROM counted_results WHERE teamid IS NOT NULL) AS entry
LEFT JOIN team_round_totals AS earlier
    ON earlier.seasonyear = entry.seasonyear AND earlier.teamid = entry.teamid
    AND earlier.roundnumber < entry.roundnumber
GROUP BY entry.seasonyear, eventname, entry.teamid, entry.roundnumber
