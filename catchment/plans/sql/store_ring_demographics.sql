WITH near AS (
    SELECT store_id, b.*, $distance AS distance_m FROM open_stores a, residents b WHERE distance_m <= 5000
)
SELECT rings.store_id, radius_m, count(unit_id) AS point_count, $variables
FROM (SELECT store_id, unnest([1000, 3000, 5000]) AS radius_m FROM open_stores) rings
LEFT JOIN near ON near.store_id = rings.store_id AND distance_m <= radius_m
GROUP BY rings.store_id, radius_m
