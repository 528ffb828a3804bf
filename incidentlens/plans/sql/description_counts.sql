-- uses stages
SELECT offense_code_description, incident_count,
       CAST(row_number() OVER (ORDER BY offense_code_description COLLATE "binary") AS INTEGER) AS position
FROM (SELECT offense_code_description, CAST(count(*) AS BIGINT) AS incident_count
      FROM recent WHERE offense_code_description IS NOT NULL GROUP BY offense_code_description)
