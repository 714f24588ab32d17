-- uses: open_sessions
SELECT row_number() OVER (ORDER BY seasonyear DESC)::INT AS pass_number, seasonyear, count(*) AS open_sessions,
    sum(o.lap_rows)::BIGINT AS lap_rows, sum(o.result_rows)::BIGINT AS result_rows,
    count(*) FILTER (needs_laps AND o.lap_rows = 0 OR needs_results AND o.result_rows = 0) AS still_open
FROM open_sessions AS o
GROUP BY seasonyear
