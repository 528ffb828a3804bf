-- uses stages
SELECT 'typed' AS stage, CAST(count(*) AS BIGINT) AS row_count, 14 AS column_count,
       ['report_number', 'report_date_time', 'offense_date', 'nibrs_crime_against_category', 'offense_sub_category',
        'offense_category', 'nibrs_offense_code', 'nibrs_offense_code_description', 'precinct', 'sector', 'beat',
        'neighborhood', 'longitude', 'latitude'] AS columns
FROM typed
UNION ALL
SELECT 'clean', CAST(count(*) AS BIGINT), 14,
       ['report_number', 'report_date_time', 'offense_date', 'crime_against_category', 'offense_sub_category',
        'offense_category', 'offense_code', 'offense_code_description', 'precinct', 'sector', 'beat',
        'neighborhood', 'longitude', 'latitude']
FROM clean
UNION ALL
SELECT 'zones', CAST(count(*) AS BIGINT), 8,
       ['zone_id', 'zone_name', 'area_name', 'geometry_type', 'coordinates', 'part_count', 'ring_count', 'vertex_count']
FROM zones
UNION ALL
SELECT 'joined', CAST(count(*) AS BIGINT), 18,
       ['report_number', 'report_date_time', 'offense_date', 'crime_against_category', 'offense_sub_category',
        'offense_category', 'offense_code', 'offense_code_description', 'precinct', 'sector', 'beat',
        'neighborhood', 'longitude', 'latitude', 'geometry', 'zone_id', 'zone_name', 'area_name']
FROM joined
