-- uses: build_features
WITH inputs AS (
    SELECT seasonyear, eventname, driver, eventdate,
        list_value(UNPACK(alias(COLUMNS('^(p[123]_|q.*_s$|startingposition|cum_|avg_)')))) AS names,
        list_value(UNPACK(COLUMNS('^(p[123]_|q.*_s$|startingposition|cum_|avg_)')::DOUBLE)) AS cells
    FROM build_features
)
SELECT seasonyear, eventname, driver, eventdate,
    generate_subscripts(names, 1) AS ordinal, unnest(names) AS feature, unnest(cells) AS value
FROM inputs
