-- uses: baseline_forecasts, resolve_target_races
WITH runs AS (
    SELECT seasonyear, eventname, target_column,
        strftime(timezone('UTC', max(requested_at)), '%Y%m%d_%H%M%S') AS run_timestamp
    FROM resolve_target_races JOIN (SELECT request_id, requested_at FROM prediction_requests) USING (request_id)
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT seasonyear, eventname, target_column, run_timestamp, eventname || ' ' || seasonyear AS race,
    'Linear Regression (Raw) - base_feature' AS best_model, 'qtime_s' AS top_feature, slope AS importance,
    count(*) AS prediction_rows, first(driver ORDER BY predicted, driver) AS first_driver
FROM runs JOIN baseline_forecasts USING (seasonyear, eventname, target_column)
GROUP BY ALL
