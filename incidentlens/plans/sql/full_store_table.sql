WITH fields AS (
    SELECT report_number, unnest(map_entries(record)) AS e FROM incident_store
), cells AS (
    SELECT report_number, lower(e.key) AS column_name, arg_min(e.value, e.key) FILTER (e.value IS NOT NULL) AS value
    FROM fields GROUP BY report_number, lower(e.key)
)
SELECT column_name, count(value) AS value_count, count(DISTINCT value) AS distinct_count
FROM cells GROUP BY column_name
