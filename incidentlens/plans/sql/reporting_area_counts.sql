-- uses stages
SELECT area_name, CAST(count(*) AS BIGINT) AS incident_count
FROM recent WHERE area_name IS NOT NULL GROUP BY area_name
