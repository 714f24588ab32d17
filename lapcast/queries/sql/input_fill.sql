-- uses: numeric_inputs
SELECT ordinal, feature, count(eventdate) AS total_rows, count(value) FILTER (eventdate IS NOT NULL) AS filled_rows,
    10 * filled_rows >= total_rows OR feature = 'qtime_s' AS kept
FROM numeric_inputs
GROUP BY ordinal, feature
