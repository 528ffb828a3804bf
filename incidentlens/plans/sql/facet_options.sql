-- uses stages
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY number NULLS LAST, value COLLATE "binary") AS INTEGER) AS position
FROM (
    SELECT DISTINCT 'year' AS facet, CAST(year(offense_date) AS VARCHAR) AS value, year(offense_date) AS number FROM joined WHERE offense_date IS NOT NULL
    UNION SELECT DISTINCT 'month', CAST(month(offense_date) AS VARCHAR), month(offense_date) FROM joined WHERE offense_date IS NOT NULL
    UNION SELECT DISTINCT 'day', CAST(day(offense_date) AS VARCHAR), day(offense_date) FROM joined WHERE offense_date IS NOT NULL
    UNION SELECT DISTINCT 'neighborhood', neighborhood, NULL FROM joined WHERE offense_date IS NOT NULL AND neighborhood IS NOT NULL
    UNION SELECT DISTINCT 'offense_sub_category', offense_sub_category, NULL FROM joined
          WHERE offense_date IS NOT NULL AND neighborhood IS NOT NULL AND offense_sub_category IS NOT NULL
    UNION SELECT DISTINCT 'precinct', precinct, NULL FROM joined
          WHERE offense_date IS NOT NULL AND neighborhood IS NOT NULL AND offense_sub_category IS NOT NULL AND precinct IS NOT NULL
)
