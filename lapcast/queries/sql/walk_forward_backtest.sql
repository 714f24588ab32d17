-- uses: baseline_forecasts
SELECT seasonyear, eventname, driver, eventdate, training_rows, target AS actual, predicted
FROM baseline_forecasts
WHERE target_column = 'race_laptime_s_mean'
