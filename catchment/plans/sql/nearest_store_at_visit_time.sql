WITH
events AS (
    SELECT store_id, lon, lat, '-infinity'::TIMESTAMPTZ AS changed_at, 0 AS change_id, true AS is_open
    FROM open_stores
    UNION ALL
    SELECT store_id, lon, lat, changed_at, change_id, change_kind != 'close' FROM valid_changes
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY store_id ORDER BY changed_at, change_id) AS ended_at
    FROM events QUALIFY is_open
),
best AS (
    SELECT visit_id, min({'distance_m': $distance, 'store_id': b.store_id}) AS pick
    FROM homes a, periods b
    WHERE changed_at <= visited_at AND (ended_at IS NULL OR visited_at < ended_at)
    GROUP BY visit_id
)
SELECT visit_id, pick.store_id AS nearest_store_id, pick.distance_m,
    pick.store_id = homes.store_id AS went_to_nearest
FROM homes LEFT JOIN best USING (visit_id)
