SELECT visit_id, store_id, time_s, distance_m
FROM (
    SELECT visit_id, store_id, $nearest_node FROM homes a, road_nodes b
    WHERE store_id IN (SELECT store_id FROM open_stores) GROUP BY visit_id, store_id
)
LEFT JOIN (SELECT * FROM drives WHERE time_s <= 1200) USING (node_id, store_id)
