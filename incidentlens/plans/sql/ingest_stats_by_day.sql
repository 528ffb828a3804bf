-- uses stages
SELECT d.page_day,
       CAST(coalesce(n.fetched, 0) AS BIGINT) AS fetched_records,
       CAST(floor(coalesce(n.fetched, 0) / 1000) + 1 AS BIGINT) AS requests,
       CAST(coalesce(k.added, 0) AS BIGINT) AS new_records
FROM (SELECT CAST(unnest(range(cursor_date, today + 1, INTERVAL 1 DAY)) AS DATE) AS page_day FROM store_cursor) d
LEFT JOIN (SELECT page_day, count(DISTINCT seq) AS fetched FROM feed_records GROUP BY 1) n ON n.page_day = d.page_day
LEFT JOIN (SELECT first_day, count(*) AS added
           FROM (SELECT f.report_number, min(f.page_day) AS first_day
                 FROM feed_keyed f, store_cursor c
                 WHERE f.page_day BETWEEN c.cursor_date AND c.today
                 GROUP BY 1)
           WHERE report_number NOT IN (SELECT report_number FROM incident_store)
           GROUP BY 1) k ON k.first_day = d.page_day
