SELECT *, CASE item_type WHEN 'a' THEN 'album' WHEN 't' THEN 'track' END AS release_type,
       CASE WHEN starts_with(url, 'http') THEN url WHEN url <> '' THEN 'https:' || url END AS full_url,
       coalesce(amount_paid_usd::DECIMAL(18, 2), 0) AS price
FROM (
    SELECT poll_id, polled_at, event_pos, item_pos, unnest(from_json(item, '{
        "utc_date": "DOUBLE", "artist_name": "VARCHAR", "item_type": "VARCHAR", "item_description": "VARCHAR",
        "album_title": "VARCHAR", "currency": "VARCHAR", "amount_paid": "DOUBLE", "amount_paid_usd": "DOUBLE",
        "country": "VARCHAR", "url": "VARCHAR"}'))
    FROM (SELECT *, (generate_subscripts(items, 1) - 1)::INT AS item_pos, unnest(items) AS item FROM {feed_events})
)
