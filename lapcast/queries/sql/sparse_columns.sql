-- uses: input_fill
WITH lap_counts AS (
    SELECT count(*) AS total_rows, count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (
            if(isnan(lapnumber), NULL, lapnumber) AS lapnumber,
            if(isnan(speedi1), NULL, speedi1) AS speedi1,
            if(isnan(speedi2), NULL, speedi2) AS speedi2,
            if(isnan(speedfl), NULL, speedfl) AS speedfl,
            if(isnan(speedst), NULL, speedst) AS speedst
        )
        FROM laps
    )
)
SELECT 'laps' AS table_name, column_name, total_rows, filled_rows, 10 * filled_rows >= total_rows AS kept
FROM (UNPIVOT lap_counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'features', feature, total_rows, filled_rows, kept FROM input_fill
