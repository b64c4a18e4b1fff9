SELECT origin_id, population, dest_id, distance_m, count(business_id) AS nearer_competitors
FROM (
    SELECT * FROM centres JOIN origin_variables USING (origin_id) JOIN closest USING (origin_id)
    WHERE kind = 'store' AND dest_rank = 1 AND distance_m > 3000 AND population >= 500
) a
LEFT JOIN competitors b ON $distance < distance_m
GROUP BY origin_id, population, dest_id, distance_m
