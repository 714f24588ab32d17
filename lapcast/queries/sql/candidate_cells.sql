-- uses: numeric_inputs, input_fill, row_indicators
SELECT seasonyear, eventname, driver, feature, value AS feature_value
FROM numeric_inputs JOIN input_fill USING (feature)
WHERE kept AND value != 0
UNION ALL
SELECT seasonyear, eventname, driver, indicator, 1 FROM row_indicators
