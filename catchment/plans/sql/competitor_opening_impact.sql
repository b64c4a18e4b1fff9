WITH
openings AS (SELECT * FROM listing_changes WHERE change_kind = 'open' AND competes),
around AS (
    SELECT change_id, customer_id, spend_cents, $distance <= 2000 AS near, visited_at < changed_at AS early
    FROM openings a, homes b
    WHERE epoch_us(visited_at) - epoch_us(changed_at) BETWEEN -672 * 3600000000 AND 672 * 3600000000 - 1
),
lost AS (
    SELECT change_id FROM around WHERE near AND customer_id IS NOT NULL
    GROUP BY change_id, customer_id HAVING bool_and(early)
)
SELECT change_id, business_id,
    count(*) FILTER (near AND early) AS visits_before,
    count(*) FILTER (near AND NOT early) AS visits_after,
    coalesce(sum(spend_cents) FILTER (near AND early), 0)::BIGINT AS spend_cents_before,
    coalesce(sum(spend_cents) FILTER (near AND NOT early), 0)::BIGINT AS spend_cents_after,
    (SELECT count(*) FROM lost WHERE lost.change_id = openings.change_id) AS customers_lost,
    visits_after / nullif(visits_before, 0) / nullif(
        count(*) FILTER (NOT near AND NOT early) / nullif(count(*) FILTER (NOT near AND early), 0), 0
    ) AS visit_lift
FROM openings LEFT JOIN around USING (change_id)
GROUP BY change_id, business_id
