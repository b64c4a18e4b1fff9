SELECT store_id, coname, coalesce(c.lon, s.lon) AS lon, coalesce(c.lat, s.lat) AS lat,
    change_id AS last_change_id
FROM stores s FULL JOIN last_changes c USING (store_id)
WHERE change_kind IS DISTINCT FROM 'close'
