-- uses: split_train_predict
SELECT seasonyear, eventname, driver, row_number() OVER by_date AS row_order, ntile(5) OVER by_date::INT AS fold
FROM split_train_predict
WHERE role = 'train'
WINDOW by_date AS (ORDER BY eventdate, seasonyear, eventname, driver)
