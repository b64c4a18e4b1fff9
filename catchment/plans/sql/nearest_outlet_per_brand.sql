WITH brands AS (
    SELECT coname FROM competitors WHERE coname IS NOT NULL
    GROUP BY coname ORDER BY count(*) DESC, coname LIMIT 10
)
SELECT origin_id, coname AS comp_brand_name, business_id AS comp_dest_id, $distance AS comp_distance_m
FROM centres a, competitors b WHERE coname IN (SELECT coname FROM brands)
QUALIFY row_number() OVER (PARTITION BY origin_id, coname ORDER BY comp_distance_m, business_id) = 1
