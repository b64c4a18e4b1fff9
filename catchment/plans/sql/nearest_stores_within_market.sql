SELECT market_name, origin_id,
    row_number() OVER (PARTITION BY market_name, origin_id ORDER BY $distance, store_id)::INT AS dest_rank,
    store_id AS dest_id, $distance AS distance_m
FROM (SELECT * FROM centres JOIN in_market USING (lon, lat)) a
JOIN (SELECT * FROM open_stores JOIN in_market USING (lon, lat)) b USING (market_name)
QUALIFY dest_rank <= 6
