WITH pulls AS (
    SELECT origin_id, kind, dest_id,
        if(floor_m2 > 0, floor_m2, 1000) / pow(greatest(distance_m, 100), 2) AS pull
    FROM closest JOIN (
        SELECT 'store' AS kind, store_id AS dest_id, floor_m2 FROM open_stores
        UNION ALL SELECT 'competitor', business_id, floor_m2 FROM competitors
    ) USING (kind, dest_id)
)
SELECT store_id, count(origin_id) AS origin_count, coalesce(sum(portion), 0) AS expected_spend
FROM open_stores LEFT JOIN (
    SELECT *, grocery_spend * pull / sum(pull) OVER (PARTITION BY origin_id) AS portion
    FROM pulls JOIN origin_variables USING (origin_id)
) ON kind = 'store' AND dest_id = store_id
GROUP BY store_id
