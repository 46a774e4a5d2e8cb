SELECT poll_id, polled_at, feed, TRY_CAST(feed -> 'events' AS JSON[]) AS events,
       CASE
           WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
           WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
           WHEN json_type(feed -> 'events') IS DISTINCT FROM 'ARRAY' THEN 'no_feed'
           ELSE 'ok'
       END AS status
FROM (SELECT *, TRY_CAST(body AS JSON) AS document, document -> 'feed_data' AS feed FROM feed_polls)
