WITH RECURSIVE
going(node_id) AS (
    SELECT node_id FROM store_nodes UNION SELECT src FROM going JOIN usable_edges ON dst = node_id
),
coming(node_id) AS (
    SELECT node_id FROM store_nodes UNION SELECT dst FROM coming JOIN usable_edges ON src = node_id
)
SELECT o.origin_id, o.node_id, going.node_id IS NOT NULL AS reaches_store,
    coming.node_id IS NOT NULL AS reached_from_store
FROM (SELECT * FROM origins LEFT JOIN origin_nodes USING (origin_id)) o
LEFT JOIN going ON going.node_id = o.node_id
LEFT JOIN coming ON coming.node_id = o.node_id
WHERE NOT (reaches_store AND reached_from_store)
