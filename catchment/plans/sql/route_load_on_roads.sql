WITH RECURSIVE
next_nodes AS MATERIALIZED (
    SELECT here.store_id, src, min(dst) AS dst
    FROM usable_edges e JOIN drives here ON here.node_id = src
    JOIN drives there ON there.node_id = dst AND there.store_id = here.store_id
    WHERE here.cost = e.cost + there.cost GROUP BY here.store_id, src
),
goals AS (
    SELECT origin_id, store_id, node_id FROM origin_nodes JOIN drives USING (node_id)
    QUALIFY row_number() OVER (PARTITION BY origin_id ORDER BY time_s, store_id) = 1
),
steps(origin_id, store_id, src, dst) AS (
    SELECT origin_id, store_id, NULL::BIGINT, node_id FROM goals
    UNION ALL
    SELECT origin_id, s.store_id, n.src, n.dst
    FROM steps s JOIN next_nodes n ON n.store_id = s.store_id AND n.src = s.dst
)
SELECT src, dst, count(*) AS origin_count, sum(population)::BIGINT AS population
FROM steps JOIN origin_variables USING (origin_id) WHERE src IS NOT NULL
GROUP BY src, dst
