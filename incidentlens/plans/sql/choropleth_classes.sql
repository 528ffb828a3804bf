-- uses stages
SELECT zone_id, zone_name, incident_count,
       CAST(CASE WHEN hi = lo THEN 1
                 ELSE least(floor((incident_count - lo) * 6 / (hi - lo)) + 1, 6) END AS INTEGER) AS class
FROM (
    SELECT *, min(incident_count) OVER () AS lo, max(incident_count) OVER () AS hi
    FROM (SELECT z.zone_id, z.name AS zone_name, CAST(coalesce(t.n, 0) AS BIGINT) AS incident_count
          FROM zones z
          LEFT JOIN (SELECT zone_name, count(*) AS n FROM joined WHERE zone_name IS NOT NULL GROUP BY zone_name) t
            ON t.zone_name = z.name)
)
