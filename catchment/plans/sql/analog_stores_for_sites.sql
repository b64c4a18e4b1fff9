WITH
profiles AS (
    SELECT site_id, store_id, $variables
    FROM (SELECT * FROM sites UNION ALL BY NAME SELECT * FROM open_stores) a, residents b
    WHERE $distance <= 3000 GROUP BY site_id, store_id
),
features AS (
    SELECT site_id, store_id, unnest([1, 2, 3, 4]) AS feature,
        unnest([population, avg_income, avg_age, car_share]) AS x
    FROM profiles WHERE avg_income + avg_age + car_share IS NOT NULL
),
scales AS (
    SELECT feature, nullif(stddev_pop(x), 0) AS deviation
    FROM features WHERE store_id IS NOT NULL GROUP BY feature
),
gaps AS (
    SELECT a.site_id, b.store_id,
        round(sqrt(coalesce(sum(pow((a.x - b.x) / deviation, 2)), 0)), 6) AS profile_gap
    FROM features a JOIN features b USING (feature) JOIN scales USING (feature)
    WHERE a.site_id IS NOT NULL AND b.store_id IS NOT NULL GROUP BY a.site_id, b.store_id
)
SELECT site_id,
    row_number() OVER (PARTITION BY site_id ORDER BY profile_gap, store_id)::INT AS analog_rank,
    store_id, profile_gap
FROM gaps QUALIFY analog_rank <= 5
