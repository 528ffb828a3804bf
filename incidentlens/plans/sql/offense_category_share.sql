-- uses stages
SELECT offense_category, incident_count, incident_count / sum(incident_count) OVER () AS share
FROM (SELECT offense_category, CAST(count(*) AS BIGINT) AS incident_count FROM faceted GROUP BY 1)
QUALIFY offense_category IS NOT NULL
