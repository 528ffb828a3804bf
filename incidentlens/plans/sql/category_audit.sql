-- uses stages
SELECT p.crime_against_category AS category, CAST(count(*) AS BIGINT) AS before_count,
       CAST(coalesce(max(a.n), 0) AS BIGINT) AS after_count
FROM (SELECT * FROM placeholder_free WHERE source = 'store') p
LEFT JOIN (SELECT crime_against_category, count(*) AS n FROM clean GROUP BY 1) a
  ON a.crime_against_category = p.crime_against_category
WHERE p.crime_against_category IS NOT NULL
GROUP BY p.crime_against_category
