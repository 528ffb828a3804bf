-- uses stages
SELECT value, incident_count,
       CAST(row_number() OVER (ORDER BY incident_count DESC, value COLLATE "binary") AS INTEGER) AS position
FROM (SELECT offense_category AS value, CAST(count(*) AS BIGINT) AS incident_count
      FROM faceted WHERE offense_category IS NOT NULL GROUP BY 1)
