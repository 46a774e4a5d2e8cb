SELECT * FROM item_pages WHERE http_status = 200 QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)
