-- uses: dated_outcomes, training_outcomes
WITH lines AS (
    SELECT target_column, count(target) AS training_rows,
        CASE WHEN min(qtime_s) < max(qtime_s) AND min(target) < max(target)
            THEN regr_slope(target, qtime_s) WHEN training_rows > 0 THEN 0 END AS slope,
        avg(target) - slope * avg(qtime_s) AS intercept
    FROM (SELECT DISTINCT target_column FROM dated_outcomes) LEFT JOIN training_outcomes USING (target_column)
    GROUP BY target_column
)
SELECT target_column, training_rows, slope, intercept, avg(abs(intercept + slope * qtime_s - target)) AS mae,
    CASE WHEN min(target) < max(target) THEN 1 - avg((intercept + slope * qtime_s - target) ^ 2) / var_pop(target) END
        AS r2
FROM lines LEFT JOIN training_outcomes USING (target_column)
GROUP BY ALL
