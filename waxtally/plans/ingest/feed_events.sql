SELECT poll_id, polled_at, (generate_subscripts(events, 1) - 1)::INT AS event_pos,
       TRY_CAST(unnest(events) -> 'items' AS JSON[]) AS items
FROM {feed_documents}
WHERE status = 'ok'
