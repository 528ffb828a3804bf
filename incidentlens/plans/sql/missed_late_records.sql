-- uses stages
SELECT f.seq, f.report_number, f.page_day, f.fetched_at,
       CAST(CAST(timezone('UTC', f.fetched_at) AS DATE) - f.page_day AS INTEGER) AS lag_days,
       f.report_number NOT IN (SELECT report_number FROM incident_store) AS new_key
FROM feed_keyed f, store_cursor c
WHERE f.page_day < c.cursor_date
