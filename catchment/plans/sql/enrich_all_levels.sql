SELECT geo_id, geo_level, $variables
FROM geographies
LEFT JOIN (held JOIN residents USING (lon, lat)) ON area_id = geo_id AND layer = geo_level
GROUP BY geo_id, geo_level
