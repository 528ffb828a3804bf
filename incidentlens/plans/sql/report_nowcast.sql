-- uses stages
, counted AS (
    SELECT date_diff('day', CAST(offense_date AS DATE), DATE '2025-10-20') AS age,
           date_diff('day', CAST(offense_date AS DATE), CAST(report_date_time AS DATE)) AS delay
    FROM clean WHERE CAST(report_date_time AS DATE) <= DATE '2025-10-20'
), kept AS (
    SELECT * FROM counted WHERE delay BETWEEN 0 AND 60
), shares AS (
    SELECT q, coalesce((SELECT sum(CAST(delay = q AS INT)) / count(*) FROM kept WHERE age >= q AND delay <= q), 0) AS g
    FROM range(1, 61) t(q)
), days AS (
    SELECT age, (SELECT count(*) FROM kept k WHERE k.age = a.age) AS reported_count,
           coalesce((SELECT product(1 - g) FROM shares WHERE q > a.age), 1.0) AS completeness
    FROM range(0, 61) a(age)
)
SELECT CAST(DATE '2025-10-20' - CAST(age AS INT) AS DATE) AS day, reported_count, completeness,
       CASE WHEN completeness > 0 THEN reported_count / completeness END AS expected_count
FROM days
