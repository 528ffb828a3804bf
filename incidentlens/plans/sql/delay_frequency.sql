-- uses stages
SELECT report_delay_days AS bin_start, CAST(count(*) AS BIGINT) AS incident_count
FROM delayed GROUP BY 1
