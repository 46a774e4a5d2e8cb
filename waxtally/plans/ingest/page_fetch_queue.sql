SELECT full_url, count(*) AS waiting_events, sum(price)::DOUBLE AS waiting_revenue,
       min(polled_at) AS first_polled_at,
       (SELECT count(*) FROM item_pages p WHERE p.url = full_url) AS failed_fetches,
       (SELECT last(http_status ORDER BY fetch_id) FROM item_pages p WHERE p.url = full_url) AS last_status
FROM {sold_music}
WHERE full_url IS NOT NULL AND full_url NOT IN (SELECT url FROM {latest_pages})
GROUP BY full_url
