-- uses stages
SELECT 'offense' AS series, CAST(offense_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS incident_count
FROM recent WHERE offense_date IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'report', CAST(report_date_time AS DATE), CAST(count(*) AS BIGINT)
FROM recent WHERE report_date_time IS NOT NULL GROUP BY 1, 2
