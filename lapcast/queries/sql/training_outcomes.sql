-- uses: dated_outcomes, latest_race
SELECT * FROM dated_outcomes ANTI JOIN latest_race USING (seasonyear, eventname) WHERE target IS NOT NULL
