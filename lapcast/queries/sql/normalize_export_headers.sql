-- uses: export_lines
SELECT *,
    lower(regexp_replace(regexp_replace(raw_name, '[\t-\r\x{85}\p{Z}]+', '_', 'g'), '\W', '', 'g')) AS column_name,
    count(*) OVER (PARTITION BY export_id, column_name) > 1 AS collides
FROM (
    SELECT export_id, generate_subscripts(fields, 1)::INT AS field_number, unnest(fields) AS raw_name
    FROM export_lines
    WHERE line_number = 1 AND fields != ['']
)
