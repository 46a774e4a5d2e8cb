SELECT poll_id, event_pos, full_url, fetch_id, fetched_at
FROM {sold_music}
LEFT JOIN item_pages p ON p.url = full_url AND http_status = 200
    AND fetched_at BETWEEN polled_at AND polled_at + INTERVAL 15 MINUTE
WHERE full_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id, event_pos ORDER BY fetched_at, fetch_id) = 1
