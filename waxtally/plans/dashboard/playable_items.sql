-- The first three playable items of each document, without the markup of their players.
SELECT poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY event_pos, item_pos)::INT AS slot,
       release_type AS player_kind, player_id, item_description AS title, full_url
FROM {feed_items} i
JOIN {page_player_ids} p ON p.url = i.full_url
WHERE release_type IS NOT NULL AND player_id IS NOT NULL
QUALIFY slot <= 3
