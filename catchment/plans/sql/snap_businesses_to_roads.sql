SELECT business_id, node_id, distance_m
FROM listing LEFT JOIN (
    SELECT business_id, $nearest_node, min($distance) AS distance_m
    FROM shops a, road_nodes b GROUP BY business_id
) USING (business_id)
