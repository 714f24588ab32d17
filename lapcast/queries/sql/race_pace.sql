-- uses: speed_aggregates, race_results
WITH metrics AS (
    SELECT seasonyear, eventname, driver, COLUMNS('^.*_.*$') AS 'race_\0'
    FROM speed_aggregates WHERE session = 'Race'
)
SELECT metrics.*, race_time_s, race_time_s / nullif(race_num_laps, 0) AS calc_race_avg_laptime
FROM metrics LEFT JOIN race_results USING (seasonyear, eventname, driver)
