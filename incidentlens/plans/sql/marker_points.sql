-- uses stages
SELECT report_number, zone_id, latitude, longitude,
       CASE offense_category WHEN 'ALL OTHER' THEN 'blue' WHEN 'PROPERTY CRIME' THEN 'red'
            WHEN 'VIOLENT CRIME' THEN 'green' ELSE 'gray' END AS color,
       'Zone: ' || coalesce(zone_name, '') || ' | Category: ' || coalesce(offense_category, '')
         || ' | Description: ' || coalesce(offense_code_description, '') || ' | Neighborhood: ' || coalesce(neighborhood, '') AS label
FROM recent WHERE latitude IS NOT NULL AND longitude IS NOT NULL
