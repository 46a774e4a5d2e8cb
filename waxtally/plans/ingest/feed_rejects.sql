SELECT poll_id, -1 AS event_pos, 'bad_document' AS reason FROM {feed_documents} WHERE status <> 'ok'
UNION ALL
SELECT poll_id, event_pos,
       CASE
           WHEN item_pos IS NULL THEN 'no_item'
           WHEN release_type IS NULL THEN 'not_music'
           WHEN full_url IS NULL THEN 'no_url'
           WHEN fetch_id IS NULL THEN 'no_page'
           WHEN release_date IS NULL THEN 'no_release_date'
           WHEN artist_name IS NULL THEN 'no_artist'
           WHEN item_description IS NULL THEN 'no_title'
           WHEN amount_paid_usd IS NULL THEN 'no_price'
       END AS reason
FROM {feed_events}
LEFT JOIN (FROM {feed_items} WHERE item_pos = 0) USING (poll_id, event_pos)
LEFT JOIN {page_release_dates} d ON d.url = full_url
WHERE reason IS NOT NULL
