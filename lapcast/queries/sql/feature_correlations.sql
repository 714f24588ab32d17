-- uses: split_train_predict, numeric_inputs
WITH cells AS (
    SELECT seasonyear, eventname, driver, feature, coalesce(value, 0) AS value
    FROM split_train_predict JOIN numeric_inputs USING (seasonyear, eventname, driver)
    WHERE role = 'train'
)
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (seasonyear, eventname, driver)
WHERE a.feature < b.feature
GROUP BY ALL
