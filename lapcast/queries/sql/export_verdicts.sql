-- uses: normalize_export_headers
SELECT export_id, seasonyear, eventname, session, names,
    CASE
        WHEN coalesce(body, '') = '' THEN 'empty_body'
        WHEN names IS NULL THEN 'no_header'
        WHEN any_collide THEN 'colliding_columns'
        WHEN NOT list_has_all(names, ['driver', 'lapnumber']) THEN 'missing_required_column'
    END AS rejection
FROM lap_exports
LEFT JOIN (
    SELECT export_id, list(column_name ORDER BY field_number) AS names, bool_or(collides) AS any_collide
    FROM normalize_export_headers
    GROUP BY ALL
) USING (export_id)
