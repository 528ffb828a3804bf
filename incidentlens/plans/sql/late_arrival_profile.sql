-- uses stages
SELECT CAST(CAST(timezone('UTC', f.fetched_at) AS DATE) - f.page_day AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE f.page_day < c.cursor_date) AS BIGINT) AS missed_without_lookback
FROM feed_keyed f, store_cursor c
GROUP BY 1
