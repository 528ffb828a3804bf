-- uses stages
SELECT least(min(CAST(offense_date AS DATE)), min(CAST(report_date_time AS DATE))) AS first_day,
       greatest(max(CAST(offense_date AS DATE)), max(CAST(report_date_time AS DATE))) AS last_day
FROM recent
