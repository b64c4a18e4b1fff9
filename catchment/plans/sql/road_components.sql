WITH RECURSIVE
links AS (SELECT src, dst FROM usable_edges UNION SELECT dst, src FROM usable_edges),
lowest(node_id, component_id) USING KEY (node_id) AS (
    SELECT node_id, node_id FROM road_nodes
    UNION ALL
    SELECT dst, min(l.component_id)
    FROM lowest l JOIN links ON src = l.node_id JOIN recurring.lowest known ON known.node_id = dst
    WHERE l.component_id < known.component_id
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
