WITH
named AS (SELECT aoi_id::VARCHAR AS area_id, market_name FROM market_areas WHERE market_name IS NOT NULL),
market_edges AS (FROM area_edges JOIN named USING (area_id) WHERE layer = 'market'),
edge_pairs AS (
    SELECT market_name, m.area_id AS aoi_id, g.area_id AS geo_id, m, g,
        sign((m.x2 - m.x1) * (g.y1 - m.y1) - (m.y2 - m.y1) * (g.x1 - m.x1)) AS g1_side,
        sign((m.x2 - m.x1) * (g.y2 - m.y1) - (m.y2 - m.y1) * (g.x2 - m.x1)) AS g2_side,
        sign((g.x2 - g.x1) * (m.y1 - g.y1) - (g.y2 - g.y1) * (m.x1 - g.x1)) AS m1_side,
        sign((g.x2 - g.x1) * (m.y2 - g.y1) - (g.y2 - g.y1) * (m.x2 - g.x1)) AS m2_side
    FROM market_edges m JOIN (FROM area_edges WHERE layer != 'market') g
        ON least(m.y1, m.y2) <= greatest(g.y1, g.y2) AND least(g.y1, g.y2) <= greatest(m.y1, m.y2)
),
touched AS (
    SELECT market_name, geo_id FROM edge_pairs
    WHERE g1_side * g2_side <= 0 AND m1_side * m2_side <= 0
        AND least(m.x1, m.x2) <= greatest(g.x1, g.x2) AND least(g.x1, g.x2) <= greatest(m.x1, m.x2)
    UNION
    SELECT market_name, geo_id FROM edge_pairs GROUP BY market_name, geo_id, aoi_id, g
    HAVING count(*) FILTER ((m.y1 <= g.y1) != (m.y2 <= g.y1) AND g1_side * (m.y2 - m.y1) > 0) & 1 = 1
    UNION
    SELECT market_name, geo_id FROM edge_pairs GROUP BY market_name, geo_id, m
    HAVING count(*) FILTER ((g.y1 <= m.y1) != (g.y2 <= m.y1) AND m1_side * (g.y2 - g.y1) > 0) & 1 = 1
)
SELECT market_name, 'Business' AS layer_name, business_id::VARCHAR AS feature_id,
    coname AS feature_name, 1 AS vertex_count
FROM shops JOIN in_market USING (lon, lat)
UNION ALL
SELECT market_name, geo_level, geo_id, geo_name, len(flatten(rings))::INT
FROM touched JOIN geographies USING (geo_id)
