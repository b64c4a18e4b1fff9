SELECT origin_id, $by_rank(dest_id, distance_m)
FROM origins LEFT JOIN (SELECT * FROM closest WHERE kind = 'store') USING (origin_id)
GROUP BY origin_id
