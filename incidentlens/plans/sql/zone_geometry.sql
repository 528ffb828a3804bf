-- uses stages
SELECT zone_id, zone_name, area_name, geometry_type, coordinates,
       CAST(len(coordinates) AS INTEGER) AS part_count,
       CAST(list_sum(list_transform(coordinates, lambda p: len(p))) AS INTEGER) AS ring_count,
       CAST(list_sum(list_transform(flatten(coordinates), lambda r: len(r))) AS INTEGER) AS vertex_count
FROM zone_shapes
