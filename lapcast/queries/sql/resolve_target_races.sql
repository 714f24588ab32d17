-- uses: build_features, latest_race
WITH requests AS (
    SELECT DISTINCT request_id, target_column, coalesce(gp_name != '' AND gp_season != 0, false) AS named,
        CASE WHEN named THEN gp_season ELSE (SELECT seasonyear FROM latest_race) END AS season,
        CASE WHEN named THEN gp_name ELSE (SELECT eventname FROM latest_race) END AS name
    FROM prediction_requests
)
SELECT request_id, seasonyear, eventname, eventdate, target_column,
    CASE
        WHEN eventdate IS NULL THEN 'unknown_race'
        WHEN target_column IN (
            'race_time_s', 'points', 'race_laptime_s_min', 'race_laptime_s_mean', 'calc_race_avg_laptime',
            'finished', 'finalposition'
        ) THEN 'ok'
        ELSE 'bad_target'
    END AS status
FROM requests
LEFT JOIN (SELECT DISTINCT seasonyear, eventname, eventdate FROM build_features WHERE eventdate IS NOT NULL)
    ON seasonyear = season AND eventname = name
