-- uses: practice_features, race_results, weekend_bounds, counted_results, team_round_totals
WITH waiting AS (
    SELECT seasonyear, eventname, driver, roundnumber
    FROM practice_features
    JOIN weekend_bounds USING (seasonyear, eventname)
    ANTI JOIN race_results USING (seasonyear, eventname, driver)
    WHERE started
), form AS (
    SELECT w.seasonyear, w.eventname, w.driver, w.roundnumber, count(e.driver) AS earlier_races,
        first(teamid ORDER BY e.roundnumber DESC, e.eventname DESC) FILTER (teamid IS NOT NULL) AS teamid,
        coalesce(sum(points), 0) AS cum_points_at_qualifiying_team,
        round_even(coalesce(sum(finalposition), 0) / nullif(w.roundnumber, 0) * 100, 0) / 100
            AS avg_finalposition_at_qualifying_team,
        round_even(count(*) FILTER (finished) / nullif(w.roundnumber, 0) * 100, 0) / 100
            AS avg_races_in_points_at_qualifying_team
    FROM waiting AS w
    LEFT JOIN counted_results AS e
        ON e.seasonyear = w.seasonyear AND e.driver = w.driver AND e.roundnumber < w.roundnumber
    GROUP BY w.seasonyear, w.eventname, w.driver, w.roundnumber
), with_team_points AS (
    SELECT *, (
        SELECT coalesce(sum(points), 0)
        FROM team_round_totals AS t
        WHERE t.seasonyear = form.seasonyear AND t.teamid = form.teamid AND t.roundnumber < form.roundnumber
    ) AS team_points
    FROM form
)
SELECT * EXCLUDE (team_points),
    CASE WHEN teamid IS NOT NULL THEN round_even(team_points / nullif(roundnumber, 0) * 100, 0) / 100 END
        AS avg_points_at_qualifying
FROM with_team_points
