-- uses: candidate_cells, split_train_predict
SELECT seasonyear, eventname, driver, feature, feature_value, role, feature = 'qtime_s' AS in_base
FROM split_train_predict JOIN candidate_cells USING (seasonyear, eventname, driver)
