WITH
latest AS (
    SELECT store_id, $distance AS distance_m FROM homes a JOIN open_stores b USING (store_id)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, customer_id ORDER BY visited_at DESC, visit_id DESC) = 1
),
radii AS (
    SELECT store_id, count(*) AS customers,
        list_sort(list(distance_m))[(7 * count(*) + 9) // 10] AS radius_m
    FROM latest GROUP BY store_id
)
SELECT store_id, customers, radius_m, coalesce(sum(households), 0)::BIGINT AS households
FROM radii JOIN open_stores a USING (store_id) LEFT JOIN residents b ON $distance <= radius_m
GROUP BY store_id, customers, radius_m
