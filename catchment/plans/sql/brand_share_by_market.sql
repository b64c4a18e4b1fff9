SELECT market_name, brand, outlets, outlet_share,
    rank() OVER (PARTITION BY market_name ORDER BY outlets DESC)::INT AS brand_rank
FROM (
    SELECT market_name,
        translate(trim(coname, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS brand,
        count(*) AS outlets, outlets / sum(outlets) OVER (PARTITION BY market_name) AS outlet_share
    FROM shops JOIN in_market USING (lon, lat) WHERE naics = '44511001'
    GROUP BY market_name, brand
)
WHERE length(brand) > 0
