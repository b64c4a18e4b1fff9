SELECT business_id, store_id, coname AS comp_brand_name, $distance AS distance_m
FROM competitors a, open_stores b WHERE distance_m <= 1000
