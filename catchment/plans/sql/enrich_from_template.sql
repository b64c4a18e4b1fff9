SELECT aoi_id, households, avg_income, avg_age, children
FROM (
    SELECT aoi_id, $variables
    FROM market_areas LEFT JOIN (
        SELECT * FROM held JOIN residents USING (lon, lat) WHERE layer = 'market'
    ) ON area_id = aoi_id::VARCHAR
    GROUP BY aoi_id
)
