-- uses stages
SELECT CAST(hour(offense_date) AS INTEGER) AS hour, offense_sub_category, CAST(count(*) AS BIGINT) AS incident_count
FROM recent WHERE offense_sub_category IS NOT NULL GROUP BY ALL
