-- uses stages
SELECT CAST(offense_date AS DATE) AS day, crime_against_category, CAST(count(*) AS BIGINT) AS incident_count
FROM recent WHERE crime_against_category IS NOT NULL AND offense_date IS NOT NULL GROUP BY 1, 2
