WITH reach AS (
    SELECT store_id, time_s, unit_id, population, households
    FROM (SELECT unit_id, $nearest_node FROM residents a, road_nodes b GROUP BY unit_id)
    JOIN drives USING (node_id) JOIN residents USING (unit_id)
)
SELECT limits.store_id, limit_s, count(unit_id) AS point_count,
    coalesce(sum(population), 0)::BIGINT AS population,
    coalesce(sum(households), 0)::BIGINT AS households
FROM (SELECT store_id, unnest([300, 600, 900]) AS limit_s FROM open_stores) limits
LEFT JOIN reach ON reach.store_id = limits.store_id AND time_s <= limit_s
GROUP BY limits.store_id, limit_s
