-- uses stages
SELECT report_number,
       CAST(floor((epoch_us(report_date_time) - epoch_us(offense_date)) / 86400000000.0) AS BIGINT) AS report_delay_days
FROM clean
