-- uses stages
SELECT z.zone_id, z.name AS zone_name, CAST(coalesce(t.n, 0) AS BIGINT) AS incident_count
FROM zones z
LEFT JOIN (SELECT zone_name, count(*) AS n FROM joined WHERE zone_name IS NOT NULL GROUP BY zone_name) t
  ON t.zone_name = z.name
