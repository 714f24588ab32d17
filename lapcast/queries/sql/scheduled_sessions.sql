-- uses: refresh_schedule
SELECT seasonyear, eventname, session, min(eventformat) AS eventformat, min(sessiondateutc) AS sessiondateutc
FROM refresh_schedule
WHERE session IS NOT NULL
GROUP BY ALL
