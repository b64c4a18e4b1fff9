WITH
last_moves AS (
    SELECT * FROM listing_changes
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY changed_at DESC, change_id DESC) = 1
),
versions AS (
    SELECT false AS revised, business_id, coname, lon, lat FROM competitors
    UNION ALL
    SELECT true, business_id, coname, lon, lat FROM competitors ANTI JOIN last_moves USING (business_id)
    UNION ALL
    SELECT true, business_id, coname, lon, lat FROM last_moves WHERE competes
),
ranked AS (
    SELECT revised, origin_id, business_id AS dest_id, coname AS brand_name, $distance AS distance_m,
        row_number() OVER (PARTITION BY revised, origin_id ORDER BY distance_m, dest_id) AS dest_rank
    FROM centres a, versions b
    QUALIFY dest_rank <= 6
),
moved AS (
    SELECT origin_id FROM ranked
    GROUP BY origin_id, dest_rank, dest_id, brand_name, distance_m HAVING count(*) = 1
)
SELECT origin_id, $by_rank(comp_dest_id, comp_brand_name, comp_distance_m),
    origin_id IN (SELECT origin_id FROM moved) AS changed
FROM origins LEFT JOIN (SELECT * FROM ranked WHERE revised) USING (origin_id)
GROUP BY origin_id
