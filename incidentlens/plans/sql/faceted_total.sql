-- uses stages
SELECT CAST(count(*) AS BIGINT) AS incident_count FROM faceted
