-- uses stages
SELECT zone_name, crime_against_category, CAST(count(*) AS BIGINT) AS incident_count
FROM recent WHERE zone_name IS NOT NULL AND crime_against_category IS NOT NULL
GROUP BY zone_name, crime_against_category
