SELECT business_id, coname, naics, sic, lon, lat
FROM shops JOIN in_aoi USING (lon, lat)
WHERE naics = '72259107'
