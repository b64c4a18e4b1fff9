SELECT layer_name, count(*) AS features, sum(vertex_count)::BIGINT AS vertices
FROM (
    SELECT 'Business' AS layer_name, 1 AS vertex_count FROM listing
    UNION ALL SELECT geo_level, coalesce(len(flatten(rings)), 0) FROM geographies
)
GROUP BY layer_name
