WITH events AS (
    SELECT DISTINCT * FROM event_calendar WHERE seasonyear IN (2022, 2023, 2024) AND eventname != 'Pre-Season Test'
), slots AS (
    SELECT seasonyear, eventname, unnest([1, 2, 3, 4, 5]) AS slot,
        roundnumber, country, location, officialeventname, eventdate, eventformat,
        unnest([session1, session2, session3, session4, session5]) AS session,
        unnest([session1date, session2date, session3date, session4date, session5date]) AS sessiondate,
        timezone('UTC', unnest([session1dateutc, session2dateutc, session3dateutc, session4dateutc, session5dateutc]))
            AS sessiondateutc
    FROM events
)
SELECT *, row_number() OVER (ORDER BY sessiondateutc NULLS LAST, seasonyear, eventname, slot) AS schedule_order
FROM slots
WHERE session IS DISTINCT FROM 'None'
