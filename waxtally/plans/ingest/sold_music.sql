SELECT * FROM {feed_items} WHERE item_pos = 0 AND release_type IS NOT NULL
