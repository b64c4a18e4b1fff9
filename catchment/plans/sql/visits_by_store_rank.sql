SELECT origin_id, dest_rank, dest_id, distance_m, count(*) FILTER (store_id = dest_id) AS visits,
    visits / nullif(count(visit_id), 0) AS visit_share
FROM closest LEFT JOIN (homes JOIN in_origin USING (lon, lat)) USING (origin_id)
WHERE kind = 'store'
GROUP BY origin_id, dest_rank, dest_id, distance_m
