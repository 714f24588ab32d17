-- uses: file_inventory, storage_paths
WITH files AS (
    SELECT *, row_number() OVER (
        PARTITION BY seasonyear, event_slug, session_slug, kind, size_bytes = 0 ORDER BY modified_at DESC, path DESC
    ) AS age
    FROM lake_files
    LEFT JOIN file_inventory USING (path)
    LEFT JOIN (SELECT DISTINCT seasonyear, event_slug, session_slug, true AS scheduled FROM storage_paths)
        USING (seasonyear, event_slug, session_slug)
    WHERE starts_with(path, 'raw/') AND path != 'raw/schedules.parquet'
)
SELECT path,
    CASE
        WHEN kind IS NULL THEN 'stray'
        WHEN NOT valid THEN 'malformed'
        WHEN scheduled IS NULL THEN 'unscheduled'
        WHEN size_bytes = 0 THEN 'empty'
        WHEN age > 1 THEN 'superseded'
    END AS problem,
    size_bytes
FROM files
WHERE problem IS NOT NULL
