SELECT origin_id, dest_rank, dest_id, distance_m FROM closest WHERE kind = 'revised'
