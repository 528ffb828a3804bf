-- uses stages
SELECT crime_against_category, incident_count, incident_count / sum(incident_count) OVER () AS share
FROM (SELECT crime_against_category, CAST(count(*) AS BIGINT) AS incident_count FROM faceted GROUP BY 1)
QUALIFY crime_against_category IS NOT NULL
