SELECT geo_id, area_measures.* EXCLUDE (layer, area_id)
FROM geographies LEFT JOIN area_measures ON area_id = geo_id AND layer = geo_level
