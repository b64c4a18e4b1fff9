SELECT geo_id, geo_name, len(flatten(rings))::INT AS vertex_count, shape_area
FROM geographies
JOIN area_measures ON area_id = geo_id AND layer = 'Block Group'
JOIN in_aoi ON lon = centre_lon AND lat = centre_lat
