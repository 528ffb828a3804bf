-- uses stages
SELECT * REPLACE (
           CASE WHEN geometry IS NOT NULL THEN
               'POINT (' || CASE WHEN longitude = 0 THEN '0' ELSE regexp_replace(CAST(longitude AS VARCHAR), '\.0$', '') END
               || ' ' || CASE WHEN latitude = 0 THEN '0' ELSE regexp_replace(CAST(latitude AS VARCHAR), '\.0$', '') END || ')'
           END AS geometry)
FROM with_delay
