SELECT origin_id, dest_rank, revised.dest_id, revised.time_s,
    original.dest_id AS old_dest_id, original.time_s AS old_time_s
FROM (SELECT * FROM fastest WHERE kind = 'revised') revised
LEFT JOIN (SELECT * FROM fastest WHERE kind = 'store') original USING (origin_id, dest_rank)
