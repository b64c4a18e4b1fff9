SELECT * FROM origin_variables
LEFT JOIN (
    SELECT origin_id, $by_rank(dest_id, distance_m) FROM closest WHERE kind = 'store' GROUP BY 1
) USING (origin_id)
LEFT JOIN (
    SELECT origin_id, $by_rank(comp_dest_id, comp_distance_m)
    FROM closest WHERE kind = 'competitor' GROUP BY 1
) USING (origin_id)
