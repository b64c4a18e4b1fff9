SELECT origin_id, population, coalesce(n, 0) AS business_count, dest_id AS dest_id_1,
    distance_m AS distance_m_1, population / n AS residents_per_business
FROM origin_variables
LEFT JOIN (
    SELECT origin_id, count(*) AS n FROM shops JOIN in_origin USING (lon, lat) GROUP BY 1
) USING (origin_id)
LEFT JOIN (SELECT * FROM closest WHERE kind = 'store' AND dest_rank = 1) USING (origin_id)
