-- uses: session_leaves
SELECT seasonyear, eventname, session, 'not_a_json_object' AS problem
FROM session_info
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) != 'OBJECT' ELSE payload IS NOT NULL END
UNION
SELECT seasonyear, eventname, session, 'colliding_names'
FROM session_leaves
GROUP BY seasonyear, eventname, session, column_name
HAVING count(*) > 1
