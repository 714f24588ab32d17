-- uses: export_lines, export_verdicts, read_lap_exports
SELECT export_id, seasonyear, eventname, session, line_number,
    CASE
        WHEN fields = [''] THEN 'blank_line'
        WHEN len(fields) != len(names) THEN 'wrong_field_count'
        ELSE 'unreadable_lapnumber'
    END AS reason
FROM (SELECT *, max(line_number) OVER (PARTITION BY export_id) AS last_line FROM export_lines)
JOIN export_verdicts USING (export_id)
ANTI JOIN read_lap_exports USING (export_id, line_number)
WHERE rejection IS NULL AND line_number > 1 AND NOT (line_number = last_line AND fields = [''])
UNION ALL
SELECT export_id, seasonyear, eventname, session, NULL, coalesce(rejection, 'no_laps')
FROM export_verdicts ANTI JOIN read_lap_exports USING (export_id)
