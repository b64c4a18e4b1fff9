WITH inside AS (
    SELECT unit_id, layer, area_id, population AS people,
        nullif(sum(population) OVER (PARTITION BY area_id), 0) AS whole
    FROM held JOIN residents USING (lon, lat) WHERE layer IN ('Tract', 'Zip Code')
)
SELECT t.area_id AS tract_id, z.area_id AS zip_id, count(*) AS point_count,
    coalesce(sum(t.people), 0)::BIGINT AS population,
    population / t.whole AS tract_share, population / z.whole AS zip_share
FROM inside t JOIN inside z USING (unit_id)
WHERE t.layer = 'Tract' AND z.layer = 'Zip Code'
GROUP BY t.area_id, z.area_id, t.whole, z.whole
