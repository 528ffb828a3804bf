-- uses stages
SELECT offense_sub_category, incident_count,
       CAST(row_number() OVER (ORDER BY offense_sub_category COLLATE "binary") AS INTEGER) AS position
FROM (SELECT offense_sub_category, CAST(count(*) AS BIGINT) AS incident_count
      FROM recent WHERE offense_sub_category IS NOT NULL GROUP BY offense_sub_category)
