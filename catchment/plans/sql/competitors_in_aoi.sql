SELECT business_id, coname, naics, sic, lon, lat
FROM competitors JOIN in_aoi USING (lon, lat)
