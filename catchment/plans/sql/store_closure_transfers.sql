SELECT a.store_id, b.store_id AS next_store_id, count(*) AS point_count,
    coalesce(sum(population), 0)::BIGINT AS population,
    coalesce(sum(grocery_spend), 0)::BIGINT AS grocery_spend,
    sum((b.distance_m - a.distance_m) * population) / nullif(sum(population), 0) AS extra_distance_m
FROM residents JOIN block_choices a USING (unit_id) JOIN block_choices b USING (unit_id)
WHERE a.dest_rank = 1 AND b.dest_rank = 2
GROUP BY a.store_id, b.store_id
