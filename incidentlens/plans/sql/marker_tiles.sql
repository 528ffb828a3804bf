-- uses stages
, markers AS (
    SELECT latitude, longitude, CASE offense_category WHEN 'ALL OTHER' THEN 'blue' WHEN 'PROPERTY CRIME' THEN 'red' WHEN 'VIOLENT CRIME' THEN 'green' ELSE 'gray' END AS color
    FROM recent WHERE longitude >= -180 AND longitude < 180 AND abs(latitude) <= 85.05
), squares AS (
    SELECT zoom, CAST(floor(2 ** (zoom + 4) * (longitude + 180) / 360) AS BIGINT) AS cell_x,
           CAST(floor(2 ** (zoom + 4) * (1 - asinh(tan(radians(latitude))) / pi()) / 2) AS BIGINT) AS cell_y, latitude, longitude, color
    FROM markers, range(8, 17) t(zoom)
), colors AS (
    SELECT zoom, cell_x, cell_y, color, row_number() OVER (PARTITION BY zoom, cell_x, cell_y ORDER BY count(*) DESC, color) AS n
    FROM squares GROUP BY zoom, cell_x, cell_y, color
), means AS (
    SELECT zoom, cell_x, cell_y, count(*) AS incident_count, favg(latitude) AS latitude, favg(longitude) AS longitude FROM squares GROUP BY ALL
)
SELECT CAST(zoom AS INT) AS zoom, cell_x // 16 AS tile_x, cell_y // 16 AS tile_y, cell_x, cell_y, incident_count, latitude, longitude, color
FROM means JOIN colors USING (zoom, cell_x, cell_y) WHERE n = 1
