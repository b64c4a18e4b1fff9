WITH
visits AS (
    SELECT DISTINCT *, home_lon AS lon, home_lat AS lat, epoch(visited_at) < epoch(DATE '2025-05-01') AS early
    FROM store_visits WHERE customer_id IS NOT NULL
),
totals AS (
    SELECT customer_id,
        count(*) FILTER (early) AS visits,
        coalesce(sum(visits.spend_cents) FILTER (early), 0)::BIGINT AS spend_cents,
        count(*) FILTER (NOT early) AS later_visits,
        coalesce(sum(visits.spend_cents) FILTER (NOT early), 0)::BIGINT AS later_spend_cents
    FROM visits GROUP BY 1
),
usual AS (
    SELECT customer_id, store_id FROM visits WHERE early GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id) = 1
),
home AS (
    SELECT customer_id, lon, lat FROM visits WHERE early AND $located
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY visited_at DESC, visit_id DESC) = 1
),
lives_in AS (
    SELECT customer_id, min(origin_id) AS origin_id FROM home JOIN in_origin USING (lon, lat) GROUP BY 1
),
trips AS (
    SELECT customer_id, kind, dest_id, $distance AS distance_m,
        row_number() OVER (PARTITION BY customer_id, kind ORDER BY distance_m, dest_id) AS dest_rank
    FROM home a, destinations b
)
SELECT usual.customer_id, origin_id, avg_income, avg_age, car_share, own.dest_id, own.distance_m,
    rival.dest_id AS comp_dest_id, rival.distance_m AS comp_distance_m,
    store_id AS usual_store_id, habit.distance_m AS usual_distance_m,
    visits, spend_cents, later_visits, later_spend_cents
FROM usual
JOIN totals USING (customer_id)
LEFT JOIN (lives_in JOIN origin_variables USING (origin_id)) USING (customer_id)
LEFT JOIN (FROM trips WHERE kind = 'store' AND dest_rank = 1) own USING (customer_id)
LEFT JOIN (FROM trips WHERE kind = 'competitor' AND dest_rank = 1) rival USING (customer_id)
LEFT JOIN (FROM trips WHERE kind = 'store') habit
    ON habit.customer_id = usual.customer_id AND habit.dest_id = store_id
