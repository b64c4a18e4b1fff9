-- The terms that the statements share, each worked out by brute force.
WITH RECURSIVE
residents AS (SELECT * FROM block_points WHERE $located),
open_stores AS (SELECT store_id, floor_m2, lon, lat FROM stores WHERE $located),
listing AS (SELECT DISTINCT * FROM businesses),
shops AS (SELECT * FROM listing WHERE $located),
sites AS (SELECT business_id AS site_id, lon, lat FROM shops WHERE naics = '53112908'),
competitors AS (
    SELECT * FROM shops
    WHERE (naics IN (SELECT naics FROM stores) OR sic IN (SELECT sic FROM stores))
        AND NOT EXISTS (SELECT 1 FROM stores WHERE stores.coname = shops.coname)
),
homes AS (
    SELECT * FROM (SELECT DISTINCT *, home_lon AS lon, home_lat AS lat FROM store_visits)
    WHERE $located
),
origins AS (SELECT geo_id AS origin_id FROM geographies WHERE geo_level = 'Block Group'),

-- Polygons of every layer, their measures, and the spots that they cover or hold.
areas AS NOT MATERIALIZED (
    SELECT geo_level AS layer, geo_id AS area_id, rings FROM geographies
    UNION ALL
    SELECT 'market', aoi_id::VARCHAR, rings FROM market_areas
),
area_edges AS NOT MATERIALIZED (
    SELECT layer, area_id, o.lon AS x0, o.lat AS y0, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
    FROM (
        SELECT layer, area_id, o, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT layer, area_id, rings[1][1] AS o, unnest(rings) AS ring FROM areas)
    )
),
area_measures AS NOT MATERIALIZED (
    SELECT layer, area_id,
        x0 + sum(((x1 - x0) + (x2 - x0)) * twice) / (3 * sum(twice)) AS centre_lon,
        y0 + sum(((y1 - y0) + (y2 - y0)) * twice) / (3 * sum(twice)) AS centre_lat,
        abs(sum(twice)) / 2 AS shape_area,
        sum(sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))) AS shape_length,
        min(x1) AS min_lon, min(y1) AS min_lat, max(x1) AS max_lon, max(y1) AS max_lat
    FROM (SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS twice FROM area_edges)
    GROUP BY layer, area_id, x0, y0
),
centres AS (
    SELECT area_id AS origin_id, centre_lon AS lon, centre_lat AS lat
    FROM area_measures WHERE layer = 'Block Group'
),
spots AS (
    SELECT lon, lat FROM residents UNION SELECT lon, lat FROM shops UNION SELECT lon, lat FROM homes
    UNION SELECT lon, lat FROM open_stores UNION SELECT lon, lat FROM centres
),
placed AS NOT MATERIALIZED (
    SELECT lon, lat, layer, area_id,
        count(*) FILTER ((y1 <= lat) != (y2 <= lat) AND side * (y2 - y1) > 0) & 1 = 1 AS holds,
        bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches
    FROM (
        SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
        FROM spots JOIN (
            SELECT *, unnest(generate_series(
                floor(least(y1, y2) * 512)::INT, floor(greatest(y1, y2) * 512)::INT)) AS band
            FROM area_edges JOIN area_measures USING (layer, area_id)
        ) ON band = floor(lat * 512)::INT AND lon BETWEEN min_lon AND max_lon
        WHERE (lat - y1) * (lat - y2) <= 0
    )
    GROUP BY lon, lat, layer, area_id
),
held AS NOT MATERIALIZED (SELECT lon, lat, layer, area_id FROM placed WHERE holds),
covered AS NOT MATERIALIZED (SELECT lon, lat, layer, area_id FROM placed WHERE holds OR touches),
in_origin AS (SELECT lon, lat, area_id AS origin_id FROM held WHERE layer = 'Block Group'),
in_aoi AS (SELECT DISTINCT lon, lat FROM covered WHERE layer = 'market'),
in_market AS (
    SELECT lon, lat, market_name, bool_or(holds) AS holds
    FROM placed JOIN market_areas ON area_id = aoi_id::VARCHAR
    WHERE layer = 'market' AND market_name IS NOT NULL AND (holds OR touches)
    GROUP BY lon, lat, market_name
),
origin_variables AS (
    SELECT origin_id, $variables
    FROM origins LEFT JOIN (in_origin JOIN residents USING (lon, lat)) USING (origin_id)
    GROUP BY origin_id
),

-- Store changes.
valid_changes AS (
    SELECT DISTINCT * FROM store_changes
    WHERE change_kind = 'close' OR change_kind IN ('open', 'move') AND $located
),
last_changes AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS change_count FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY changed_at DESC, change_id DESC) = 1
),
revised_stores AS (
    SELECT store_id, lon, lat FROM open_stores ANTI JOIN last_changes USING (store_id)
    UNION ALL
    SELECT store_id, lon, lat FROM last_changes WHERE change_kind != 'close'
),

-- Valid changes to the listing, and whether each leaves its business an open competitor.
listing_changes AS (
    SELECT DISTINCT *, change_kind != 'close'
        AND (naics IN (SELECT naics FROM stores) OR sic IN (SELECT sic FROM stores))
        AND NOT EXISTS (SELECT 1 FROM stores WHERE stores.coname = c.coname) AS competes
    FROM competitor_changes c
    WHERE change_kind = 'close' OR change_kind IN ('open', 'move') AND $located
),

-- Each origin's six nearest destinations of each kind, in a straight line.
destinations AS NOT MATERIALIZED (
    SELECT 'store' AS kind, store_id AS dest_id, lon, lat FROM open_stores
    UNION ALL SELECT 'competitor', business_id, lon, lat FROM competitors
    UNION ALL SELECT 'revised', store_id, lon, lat FROM revised_stores
),
closest AS NOT MATERIALIZED (
    SELECT kind, origin_id, dest_id, $distance AS distance_m,
        row_number() OVER (PARTITION BY kind, origin_id ORDER BY distance_m, dest_id)::INT AS dest_rank
    FROM centres a, destinations b
    QUALIFY dest_rank <= 6
),
block_choices AS (
    SELECT unit_id, store_id, $distance AS distance_m,
        row_number() OVER (PARTITION BY unit_id ORDER BY distance_m, store_id) AS dest_rank
    FROM residents a, open_stores b
    QUALIFY dest_rank <= 2
),

-- Roads. A cost holds the time in its high bits and the length in its low bits.
usable_edges AS (
    SELECT *, (time_s << 32) + length_m AS cost FROM road_edges
    WHERE src != dst AND time_s > 0 AND length_m > 0
        AND src IN (SELECT node_id FROM road_nodes) AND dst IN (SELECT node_id FROM road_nodes)
),
origin_nodes AS (SELECT origin_id, $nearest_node FROM centres a, road_nodes b GROUP BY origin_id),
store_nodes AS (SELECT store_id, $nearest_node FROM open_stores a, road_nodes b GROUP BY store_id),
to_stores(node_id, store_id, cost) USING KEY (node_id, store_id) AS (
    SELECT node_id, store_id, 0::BIGINT FROM store_nodes
    UNION ALL
    SELECT e.src, d.store_id, min(d.cost + e.cost)
    FROM to_stores d
    JOIN usable_edges e ON e.dst = d.node_id
    LEFT JOIN recurring.to_stores known ON known.node_id = e.src AND known.store_id = d.store_id
    WHERE known.cost IS NULL OR d.cost + e.cost < known.cost
    GROUP BY e.src, d.store_id
),
drives AS (SELECT *, cost >> 32 AS time_s, cost & 4294967295 AS distance_m FROM to_stores),
destination_nodes AS (
    SELECT kind, dest_id, $nearest_node FROM destinations a, road_nodes b GROUP BY kind, dest_id
),
to_destinations(node_id, goal, cost) USING KEY (node_id, goal) AS (
    SELECT DISTINCT node_id, node_id, 0::BIGINT FROM destination_nodes
    UNION ALL
    SELECT e.src, d.goal, min(d.cost + e.cost)
    FROM to_destinations d
    JOIN usable_edges e ON e.dst = d.node_id
    LEFT JOIN recurring.to_destinations known ON known.node_id = e.src AND known.goal = d.goal
    WHERE known.cost IS NULL OR d.cost + e.cost < known.cost
    GROUP BY e.src, d.goal
),
fastest AS (
    SELECT kind, origin_id, dest_id, cost >> 32 AS time_s, cost & 4294967295 AS distance_m,
        row_number() OVER (PARTITION BY kind, origin_id ORDER BY time_s, dest_id)::INT AS dest_rank
    FROM origin_nodes JOIN to_destinations USING (node_id)
    JOIN destination_nodes ends ON ends.node_id = goal
    QUALIFY dest_rank <= 6
)
