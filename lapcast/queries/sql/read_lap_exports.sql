-- uses: export_lines, export_verdicts
WITH named AS (
    SELECT *, CASE WHEN rejection IS NULL AND len(fields) = len(names) THEN map(names, fields) END AS cells
    FROM export_lines JOIN export_verdicts USING (export_id)
    WHERE line_number > 1
)
SELECT export_id, line_number, seasonyear, eventname, session, nullif(cells['driver'], '') AS driver,
    nullif(regexp_extract(cells['lapnumber'], '^[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS lapnumber,
    nullif(regexp_extract(cells['laptime'], '^[0-9]{1,18}$'), '')::BIGINT AS laptime,
    nullif(regexp_extract(cells['speedi1'], '^[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS speedi1,
    nullif(regexp_extract(cells['speedi2'], '^[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS speedi2,
    nullif(regexp_extract(cells['speedfl'], '^[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS speedfl,
    nullif(regexp_extract(cells['speedst'], '^[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS speedst
FROM named
WHERE lapnumber IS NOT NULL
