SELECT src, dst, edge_id, time_s, length_m, count(*) OVER (PARTITION BY src, dst) AS parallel_count
FROM usable_edges
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY time_s, length_m, edge_id) = 1
