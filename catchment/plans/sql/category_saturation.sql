WITH in_county AS (SELECT lon, lat, area_id AS county_id FROM held WHERE layer = 'County')
SELECT county_id, naics, business_count, coalesce(people, 0)::BIGINT AS population,
    10000 * business_count / nullif(people, 0) AS per_10k_residents
FROM (
    SELECT county_id, naics, count(*) AS business_count FROM shops JOIN in_county USING (lon, lat)
    WHERE regexp_full_match(naics, '[0-9]{8}') GROUP BY county_id, naics
) LEFT JOIN (
    SELECT county_id, sum(population) AS people
    FROM residents JOIN in_county USING (lon, lat) GROUP BY county_id
) USING (county_id)
