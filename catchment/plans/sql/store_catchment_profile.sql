SELECT store_id, count(unit_id) AS point_count, $variables,
    sum(distance_m * population) / nullif(sum(population), 0) AS mean_distance_m
FROM open_stores LEFT JOIN (
    SELECT * FROM block_choices JOIN residents USING (unit_id) WHERE dest_rank = 1
) USING (store_id)
GROUP BY store_id
