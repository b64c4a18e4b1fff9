SELECT origin_id, $by_rank(comp_dest_id, comp_brand_name, comp_distance_m)
FROM origins LEFT JOIN (
    SELECT closest.*, coname AS brand_name
    FROM closest JOIN competitors ON dest_id = business_id WHERE kind = 'competitor'
) USING (origin_id)
GROUP BY origin_id
