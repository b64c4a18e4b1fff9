WITH moved AS (
    SELECT origin_id FROM closest WHERE kind != 'competitor'
    GROUP BY origin_id, dest_rank, dest_id, distance_m HAVING count(*) = 1
)
SELECT origin_id, $by_rank(dest_id, distance_m), origin_id IN (SELECT origin_id FROM moved) AS changed
FROM origins LEFT JOIN (SELECT * FROM closest WHERE kind = 'revised') USING (origin_id)
GROUP BY origin_id
