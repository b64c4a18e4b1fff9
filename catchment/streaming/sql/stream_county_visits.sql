SELECT area_id AS county_id, make_timestamp(epoch_us(visited_at))::DATE AS visit_date,
    count(*) AS visits, coalesce(sum(spend_cents), 0)::BIGINT AS spend_cents
FROM homes JOIN held USING (lon, lat)
WHERE layer = 'County' AND epoch_us(received_at) - epoch_us(visited_at) <= 72 * 3600000000
GROUP BY county_id, visit_date
