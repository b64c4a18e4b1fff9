SELECT store_id,
    count(*) FILTER (distance_m <= 1000) AS within_1km,
    count(*) FILTER (distance_m <= 5000) AS within_5km,
    count(DISTINCT coname) FILTER (distance_m <= 5000) AS brands_5km,
    min([distance_m, business_id])[2] AS comp_dest_id, min(distance_m) AS comp_distance_m
FROM open_stores LEFT JOIN (
    SELECT store_id, business_id, coname, $distance AS distance_m FROM open_stores a, competitors b
) USING (store_id)
GROUP BY store_id
