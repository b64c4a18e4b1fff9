SELECT business_id, area_id AS geo_id, layer AS geo_level
FROM shops JOIN covered USING (lon, lat) WHERE layer != 'market'
