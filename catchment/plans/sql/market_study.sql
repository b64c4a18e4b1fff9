WITH
studied AS (SELECT * FROM centres JOIN in_aoi USING (lon, lat)),
ranked AS (
    SELECT kind, origin_id, dest_id, $distance AS distance_m,
        row_number() OVER (PARTITION BY kind, origin_id ORDER BY distance_m, dest_id) AS dest_rank
    FROM studied a, (SELECT * FROM destinations JOIN in_aoi USING (lon, lat)) b
    QUALIFY dest_rank <= 6
)
SELECT * FROM origin_variables
SEMI JOIN studied USING (origin_id)
LEFT JOIN (
    SELECT origin_id, $by_rank(dest_id, distance_m) FROM ranked WHERE kind = 'store' GROUP BY 1
) USING (origin_id)
LEFT JOIN (
    SELECT origin_id, $by_rank(comp_dest_id, comp_distance_m)
    FROM ranked WHERE kind = 'competitor' GROUP BY 1
) USING (origin_id)
