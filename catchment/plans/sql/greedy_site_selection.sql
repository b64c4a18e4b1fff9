WITH RECURSIVE
in_dma AS (SELECT lon, lat, area_id AS dma_id FROM held WHERE layer = 'DMA'),
reach AS MATERIALIZED (
    SELECT dma_id, unit_id, population, list(site_id) AS site_ids
    FROM (SELECT * FROM sites JOIN in_dma USING (lon, lat)) a
    JOIN (SELECT * FROM residents JOIN in_dma USING (lon, lat)) b USING (dma_id)
    WHERE $distance <= 2000
        AND unit_id NOT IN (SELECT unit_id FROM block_choices WHERE distance_m <= 2000)
    GROUP BY dma_id, unit_id, population
),
picks(dma_id, picked, population_gain) AS (
    SELECT DISTINCT dma_id, []::BIGINT[], 0::BIGINT FROM reach
    UNION ALL
    SELECT dma_id, list_append(picked, site_id), sum(population)::BIGINT AS gain
    FROM (
        SELECT dma_id, picked, population, unnest(site_ids) AS site_id
        FROM picks JOIN reach USING (dma_id)
        WHERE len(picked) < 10 AND NOT list_has_any(picked, site_ids)
    )
    GROUP BY dma_id, picked, site_id HAVING gain > 0
    QUALIFY row_number() OVER (PARTITION BY dma_id ORDER BY gain DESC, site_id) = 1
)
SELECT dma_id, len(picked)::INT AS pick_no, picked[-1] AS site_id, population_gain
FROM picks WHERE pick_no > 0
