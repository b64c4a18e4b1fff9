SELECT geo_id AS zip_id, count(DISTINCT customer_id) AS customers,
    coalesce(sum(spend_cents), 0)::BIGINT AS spend_cents,
    coalesce(sum(households), 0)::BIGINT AS households,
    1000 * customers / nullif(sum(households), 0) AS customers_per_1000
FROM geographies LEFT JOIN (
    SELECT * FROM (SELECT * FROM homes UNION ALL BY NAME SELECT * FROM residents)
    JOIN held USING (lon, lat) WHERE layer = 'Zip Code'
) ON area_id = geo_id
WHERE geo_level = 'Zip Code'
GROUP BY geo_id
