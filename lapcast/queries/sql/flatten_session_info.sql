-- uses: session_leaves, rejected_session_info
SELECT *
FROM session_leaves ANTI JOIN rejected_session_info USING (seasonyear, eventname, session)
WHERE session = 'Race'
