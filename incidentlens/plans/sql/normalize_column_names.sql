-- uses stages
SELECT raw_name,
       trim(replace(replace(replace(lower(raw_name), 'nibrs', ''), ' ', '_'), '__', '_'), '_') AS clean_name
FROM (SELECT DISTINCT unnest(map_keys(record)) AS raw_name FROM incident_store)
