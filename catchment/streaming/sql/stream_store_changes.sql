SELECT store_id, change_kind != 'close' AS is_open, if(is_open, lon, NULL) AS lon,
    if(is_open, lat, NULL) AS lat, change_id AS last_change_id, change_count
FROM last_changes
