-- uses stages
SELECT seq, any_value(page_day) AS page_day, any_value(fetched_at) AS fetched_at,
       any_value(CASE WHEN record IS NULL THEN 'unparseable' ELSE 'no_key' END) AS reason, any_value(body) AS body
FROM feed_parsed
WHERE record IS NULL OR record['report_number'] IS NULL
GROUP BY seq
