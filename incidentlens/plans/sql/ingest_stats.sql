-- uses stages
SELECT CAST(count(DISTINCT f.report_number) FILTER (WHERE f.report_number NOT IN (SELECT report_number FROM incident_store)) AS BIGINT) AS new_records,
       any_value(c.cursor_date) AS start_date, any_value(c.today) AS end_date
FROM store_cursor c
LEFT JOIN feed_keyed f ON f.page_day BETWEEN c.cursor_date AND c.today
