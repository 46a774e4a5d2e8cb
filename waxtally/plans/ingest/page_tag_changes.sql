SELECT fetch_id, url, previous_fetch_id,
       [name FOR name IN genre_names IF name NOT IN before] AS gained,
       [name FOR name IN before IF name NOT IN genre_names] AS lost
FROM (
    SELECT *, lag(fetch_id) OVER by_url AS previous_fetch_id, lag(genre_names) OVER by_url AS before
    FROM {fetch_tags} SEMI JOIN (FROM item_pages WHERE html <> '') USING (fetch_id)
    WINDOW by_url AS (PARTITION BY url ORDER BY fetch_id)
)
WHERE genre_names <> before
