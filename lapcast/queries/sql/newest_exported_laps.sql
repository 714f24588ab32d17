-- uses: read_lap_exports
SELECT read_lap_exports.*
FROM read_lap_exports JOIN (SELECT export_id, landed_at FROM lap_exports) USING (export_id)
QUALIFY rank() OVER (PARTITION BY seasonyear, eventname, session ORDER BY landed_at DESC, export_id DESC) = 1
