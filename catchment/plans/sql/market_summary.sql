SELECT market_name,
    coalesce(sum(population), 0)::BIGINT AS population,
    coalesce(sum(grocery_spend), 0)::BIGINT AS grocery_spend,
    count(store_id) AS store_count, count(business_id) AS competitor_count
FROM (
    SELECT market_name FROM market_areas WHERE market_name IS NOT NULL
    UNION ALL BY NAME SELECT * FROM residents JOIN in_market USING (lon, lat) WHERE holds
    UNION ALL BY NAME SELECT * FROM open_stores JOIN in_market USING (lon, lat)
    UNION ALL BY NAME SELECT * FROM competitors JOIN in_market USING (lon, lat)
)
GROUP BY market_name
