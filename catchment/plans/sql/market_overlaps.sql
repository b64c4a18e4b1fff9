WITH inside AS (
    SELECT unit_id, market_name, population,
        nullif(sum(population) OVER (PARTITION BY market_name), 0) AS whole
    FROM residents JOIN in_market USING (lon, lat) WHERE holds
)
SELECT a.market_name, b.market_name AS other_market, count(*) AS shared_points,
    coalesce(sum(a.population), 0)::BIGINT AS shared_population,
    shared_population / a.whole AS shared_share
FROM inside a JOIN inside b USING (unit_id) WHERE a.market_name != b.market_name
GROUP BY a.market_name, b.market_name, a.whole
