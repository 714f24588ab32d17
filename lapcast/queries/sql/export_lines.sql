SELECT export_id, generate_subscripts(lines, 1)::INT AS line_number, string_split(unnest(lines), ',') AS fields
FROM (SELECT export_id, regexp_split_to_array(body, '\r?\n') AS lines FROM lap_exports)
