SELECT polled_at::DATE AS poll_day, item_class, count(*) AS item_count, sum(price)::DOUBLE AS revenue
FROM (
    SELECT polled_at, price, CASE
        WHEN item_pos > 0 THEN 'later_item'
        WHEN release_type IS NULL THEN 'not_music'
        WHEN row_number() OVER (
            PARTITION BY item_pos, release_type IS NULL, utc_date, url, country, amount_paid_usd, item_description
            ORDER BY poll_id, event_pos) > 1 THEN 'repeat'
        ELSE 'first_seen'
    END AS item_class
    FROM {feed_items}
)
GROUP BY ALL
