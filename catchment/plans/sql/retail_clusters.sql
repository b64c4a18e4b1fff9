WITH RECURSIVE
links AS MATERIALIZED (
    SELECT a.business_id AS one, b.business_id AS other
    FROM shops a JOIN shops b ON b.lat BETWEEN a.lat - 0.0005 AND a.lat + 0.0005
    WHERE $distance <= 50
),
lowest(business_id, cluster_id) USING KEY (business_id) AS (
    SELECT business_id, business_id FROM shops
    UNION ALL
    SELECT other, min(l.cluster_id)
    FROM lowest l JOIN links ON one = l.business_id
    JOIN recurring.lowest known ON known.business_id = other
    WHERE l.cluster_id < known.cluster_id
    GROUP BY other
)
SELECT cluster_id, count(*) AS business_count, count(DISTINCT naics) AS category_count,
    count(*) FILTER (naics = '44511001') AS grocer_count
FROM lowest JOIN shops USING (business_id)
GROUP BY cluster_id HAVING business_count >= 10
