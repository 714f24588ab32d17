-- uses: walk_forward_backtest
WITH scored AS (
    SELECT *,
        row_number() OVER (PARTITION BY seasonyear, eventname ORDER BY predicted, driver) = 1 AS named_fastest,
        row_number() OVER (PARTITION BY seasonyear, eventname ORDER BY actual, driver) = 1 AS was_fastest
    FROM walk_forward_backtest
    WHERE actual IS NOT NULL AND predicted IS NOT NULL
)
SELECT eventdate, count(*) AS scored_rows, count(*) FILTER (was_fastest) AS races,
    avg(abs(predicted - actual)) AS mae,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg((predicted - actual) ^ 2) / var_pop(actual) END AS r2,
    count(*) FILTER (named_fastest AND was_fastest) AS fastest_hits
FROM scored
GROUP BY ALL
