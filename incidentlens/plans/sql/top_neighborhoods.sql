-- uses stages
SELECT neighborhood, incident_count, CAST(rank AS INTEGER) AS rank
FROM (SELECT neighborhood, incident_count,
             row_number() OVER (ORDER BY incident_count DESC, neighborhood COLLATE "binary") AS rank
      FROM (SELECT neighborhood, CAST(count(*) AS BIGINT) AS incident_count
            FROM recent WHERE neighborhood IS NOT NULL GROUP BY neighborhood))
WHERE rank <= 15
