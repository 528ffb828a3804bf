-- uses stages
SELECT zone_name, CAST(count(*) AS BIGINT) AS incident_count
FROM recent WHERE zone_name IS NOT NULL GROUP BY zone_name
