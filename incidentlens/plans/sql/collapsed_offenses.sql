-- uses stages
SELECT i.report_number, i.offense_ids, m.record['offense_id'] AS kept_offense_id
FROM (SELECT report_number, CAST(count(DISTINCT offense_id) AS BIGINT) AS offense_ids
      FROM (SELECT report_number, record['offense_id'] AS offense_id FROM incident_store
            UNION ALL
            SELECT report_number, record['offense_id'] FROM feed_keyed)
      WHERE offense_id IS NOT NULL
      GROUP BY report_number
      HAVING count(DISTINCT offense_id) > 1) i
LEFT JOIN (SELECT report_number, record FROM merged WHERE variant = 'upsert') m
  ON m.report_number = i.report_number
