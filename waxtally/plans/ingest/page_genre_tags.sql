SELECT * FROM {fetch_tags} SEMI JOIN {latest_pages} USING (fetch_id)
