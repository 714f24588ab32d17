-- uses: race_results, weekend_bounds
SELECT race_results.*, roundnumber
FROM race_results JOIN weekend_bounds USING (seasonyear, eventname)
WHERE started
