-- uses stages
SELECT report_number,
       'POINT (' || CASE WHEN longitude = 0 THEN '0' ELSE regexp_replace(CAST(longitude AS VARCHAR), '\.0$', '') END
       || ' ' || CASE WHEN latitude = 0 THEN '0' ELSE regexp_replace(CAST(latitude AS VARCHAR), '\.0$', '') END || ')' AS wkt
FROM clean
