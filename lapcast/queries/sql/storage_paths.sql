-- uses: scheduled_sessions
WITH slugged AS (
    SELECT seasonyear, eventname, session,
        [lower(regexp_replace(regexp_replace(name, '[\t-\r\x{85}\p{Z}]+', '_', 'g'), '[^\p{L}\p{N}_]', '', 'g'))
            FOR name IN [eventname, session]] AS slugs
    FROM scheduled_sessions
)
SELECT seasonyear, eventname, session, slugs[1] AS event_slug, slugs[2] AS session_slug,
    format('raw/{0}/{1}/{2}/{0}_{1}_{2}_laps.parquet', seasonyear, slugs[1], slugs[2]) AS lap_path,
    count(*) OVER (PARTITION BY lap_path) AS sessions_sharing
FROM slugged
