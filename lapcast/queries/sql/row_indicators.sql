-- uses: build_features
SELECT seasonyear, eventname, driver, 'event_' || lower(eventname) AS indicator, 'eventname' AS source_column
FROM build_features
UNION ALL
SELECT seasonyear, eventname, driver, 'team_' || lower(teamid), 'teamid' FROM build_features WHERE teamid IS NOT NULL
