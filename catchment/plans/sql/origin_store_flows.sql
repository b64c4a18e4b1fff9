SELECT flows.*, if(b.store_id IS NULL, NULL, $distance) AS distance_m
FROM (
    SELECT origin_id, store_id, count(*) AS visits, count(DISTINCT customer_id) AS customers,
        coalesce(sum(spend_cents), 0)::BIGINT AS spend_cents
    FROM homes JOIN in_origin USING (lon, lat) GROUP BY origin_id, store_id
) flows
JOIN centres a USING (origin_id) LEFT JOIN open_stores b USING (store_id)
