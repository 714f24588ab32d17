-- uses: training_outcomes, numeric_inputs, input_fill, row_indicators, indicator_columns
WITH targets AS (
    SELECT target_column, count(*) AS n, avg(target) AS mean, var_pop(target) AS variance
    FROM training_outcomes
    GROUP BY ALL
), numeric_fits AS (
    SELECT target_column, feature, input_fill.ordinal, corr(target, coalesce(value, 0)) ^ 2 AS r2
    FROM training_outcomes JOIN numeric_inputs USING (seasonyear, eventname, driver) JOIN input_fill USING (feature)
    WHERE kept
    GROUP BY ALL
), where_true AS (
    SELECT target_column, indicator, count(*) AS ones, avg(target) AS mean_of_ones
    FROM training_outcomes JOIN row_indicators USING (seasonyear, eventname, driver)
    GROUP BY ALL
), indicator_fits AS (
    -- The point-biserial form of the squared correlation.
    SELECT target_column, indicator, 100 + ordinal, (mean_of_ones - mean) ^ 2 * ones / nullif((n - ones) * variance, 0)
    FROM (SELECT *, unnest((SELECT list(target_column) FROM targets)) AS target_column FROM indicator_columns)
    JOIN targets USING (target_column)
    LEFT JOIN where_true USING (target_column, indicator)
)
SELECT target_column, feature, ordinal, n AS training_rows,
    CASE WHEN n < 3 OR r2 IS NULL OR isnan(r2) THEN 0 WHEN r2 > 1 - 1e-12 THEN 'inf' ELSE r2 / (1 - r2) * (n - 2) END
        AS f_score
FROM (FROM numeric_fits UNION ALL FROM indicator_fits) JOIN targets USING (target_column)
