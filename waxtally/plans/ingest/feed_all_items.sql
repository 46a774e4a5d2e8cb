SELECT poll_id, event_pos, item_pos, make_timestamp(floor(utc_date)::BIGINT * 1000000) AS item_time, item_type,
       release_type, artist_name, item_description, country, currency, amount_paid, amount_paid_usd, full_url
FROM {feed_items}
