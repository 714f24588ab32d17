-- uses: dated_outcomes
WITH lines AS (
    SELECT race.seasonyear, race.eventname, race.target_column, count(target) AS training_rows,
        CASE WHEN min(qtime_s) < max(qtime_s) AND min(target) < max(target)
            THEN regr_slope(target, qtime_s) WHEN training_rows > 0 THEN 0 END AS slope,
        avg(target) - slope * avg(qtime_s) AS intercept
    FROM (SELECT DISTINCT seasonyear, eventname, eventdate, target_column FROM dated_outcomes) AS race
    LEFT JOIN (FROM dated_outcomes WHERE target IS NOT NULL) AS other
        ON other.target_column = race.target_column AND other.eventdate <= race.eventdate
        AND (other.seasonyear, other.eventname) != (race.seasonyear, race.eventname)
    GROUP BY race.seasonyear, race.eventname, race.target_column
)
SELECT *, intercept + slope * qtime_s AS predicted
FROM dated_outcomes JOIN lines USING (seasonyear, eventname, target_column)
