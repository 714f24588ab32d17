WITH files AS (
    SELECT path, regexp_extract(path, '_(laps|results|session_info)\.parquet$', 1) AS kind,
        regexp_full_match(path, '(?s)raw/[0-9]{4}/[^/]+/[^/]+/.+') AS valid,
        CASE WHEN valid THEN string_split(path, '/') END AS parts
    FROM lake_files
    WHERE starts_with(path, 'raw/') AND kind != ''
)
SELECT path, kind, valid, parts[2]::INT AS seasonyear, parts[3] AS event_slug, parts[4] AS session_slug,
    array_to_string(parts[5:], '/') AS filename,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_split_to_array(parts[3], '[_ ]')], ' ') AS eventname,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_split_to_array(parts[4], '[_ ]')], ' ') AS session
FROM files
