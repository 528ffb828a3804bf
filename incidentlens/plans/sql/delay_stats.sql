-- uses stages
SELECT CAST(count(*) AS BIGINT) AS delay_count, avg(report_delay_days) AS mean_delay,
       CAST(quantile_cont(report_delay_days, 0.5) AS DOUBLE) AS median_delay
FROM delayed
