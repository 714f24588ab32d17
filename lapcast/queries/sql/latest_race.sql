-- uses: build_features
SELECT seasonyear, eventname, eventdate
FROM build_features
WHERE eventdate IS NOT NULL
ORDER BY eventdate DESC, seasonyear DESC, eventname DESC
LIMIT 1
