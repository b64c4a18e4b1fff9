WITH
months AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(visited_at)))::DATE AS month_start
    FROM store_visits
),
feed AS (
    SELECT 'store' AS kind, store_id AS dest_id, change_kind != 'close' AS counts,
        lon, lat, change_id, changed_at, received_at
    FROM valid_changes
    UNION ALL
    SELECT 'competitor', business_id, competes, lon, lat, change_id, changed_at, received_at
    FROM listing_changes
),
known AS (
    SELECT * FROM months, feed
    WHERE epoch_us(greatest(changed_at, received_at)) < epoch_us(month_start)
    QUALIFY row_number() OVER (
        PARTITION BY month_start, kind, dest_id ORDER BY changed_at DESC, change_id DESC) = 1
),
standing AS (
    SELECT month_start, kind, dest_id, lon, lat
    FROM (FROM months, destinations) ANTI JOIN known USING (month_start, kind, dest_id)
    UNION ALL
    SELECT month_start, kind, dest_id, lon, lat FROM known WHERE counts
),
ranked AS (
    SELECT month_start, kind, origin_id, dest_id, $distance AS distance_m, row_number() OVER (
        PARTITION BY month_start, kind, origin_id ORDER BY distance_m, dest_id) AS dest_rank
    FROM centres a, standing b
    QUALIFY dest_rank <= 6
),
trade AS (
    SELECT origin_id, date_trunc('month', make_timestamp(epoch_us(visited_at)))::DATE AS month_start,
        count(*) AS visits, sum(spend_cents)::BIGINT AS spend_cents
    FROM homes JOIN in_origin USING (lon, lat) GROUP BY 1, 2
)
SELECT * REPLACE (coalesce(visits, 0) AS visits, coalesce(spend_cents, 0) AS spend_cents)
FROM (FROM origins, months)
LEFT JOIN (
    SELECT origin_id, month_start, $by_rank(dest_id, distance_m)
    FROM ranked WHERE kind = 'store' GROUP BY 1, 2
) USING (origin_id, month_start)
LEFT JOIN (
    SELECT origin_id, month_start, $by_rank(comp_dest_id, comp_distance_m)
    FROM ranked WHERE kind = 'competitor' GROUP BY 1, 2
) USING (origin_id, month_start)
LEFT JOIN trade USING (origin_id, month_start)
