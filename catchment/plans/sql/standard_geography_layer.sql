SELECT geo_id, geo_name, coalesce(len(rings), 0)::INT AS ring_count,
    coalesce(len(flatten(rings)), 0)::INT AS vertex_count
FROM geographies WHERE geo_level = 'Tract'
