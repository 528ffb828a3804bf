-- uses stages
SELECT zone_id, name, area_name, tract, geoid, land_area, water_area, geometry_type, geometry FROM zones
