-- uses stages
SELECT seq, page_day, report_number, record FROM feed_keyed
WHERE page_day BETWEEN DATE '2025-01-01' AND DATE '2026-01-31'
