-- uses stages
SELECT CAST(sum(n) AS BIGINT) AS joined_rows, CAST(sum(m) AS BIGINT) AS matched_rows,
       CAST(count(*) AS BIGINT) AS incidents, CAST(count(*) FILTER (WHERE m = 0) AS BIGINT) AS unmatched_incidents
FROM (SELECT report_number, count(*) AS n, count(zone_id) AS m FROM joined GROUP BY report_number)
