-- uses: refresh_schedule
SELECT seasonyear, eventname, roundnumber,
    min(sessiondateutc) AS practice_1_dateutc, max(sessiondateutc) AS race_dateutc,
    coalesce(min(sessiondateutc) < TIMESTAMPTZ '2024-10-20 00:00:00+00', false) AS started
FROM refresh_schedule
WHERE roundnumber IS NOT NULL
GROUP BY ALL
