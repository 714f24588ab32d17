-- uses: baseline_forecasts, resolve_target_races
SELECT seasonyear, eventname, target_column, driver, training_rows, predicted,
    row_number() OVER (PARTITION BY seasonyear, eventname, target_column ORDER BY predicted, driver)::INT
        AS predicted_rank
FROM baseline_forecasts
SEMI JOIN (FROM resolve_target_races WHERE status = 'ok') USING (seasonyear, eventname, target_column)
