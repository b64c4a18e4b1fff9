WITH blocks AS (
    SELECT * FROM residents LEFT JOIN (
        SELECT unit_id, min($distance) FILTER (kind = 'store') AS own_m, min($distance) AS any_m
        FROM residents a, destinations b WHERE kind != 'revised' GROUP BY unit_id
    ) USING (unit_id)
)
SELECT site_id, count(unit_id) AS point_count,
    coalesce(sum(if(own_m = any_m, population, 0)), 0)::BIGINT AS from_own_stores,
    coalesce(sum(if(own_m = any_m, 0, population)), 0)::BIGINT AS from_competitors
FROM sites a LEFT JOIN blocks b ON any_m IS NULL OR $distance < any_m
GROUP BY site_id
