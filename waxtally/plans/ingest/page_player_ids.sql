SELECT url, fetch_id, nullif(regexp_extract(remarks, 'album id (\d+)', 1), '') AS album_id,
       nullif(regexp_extract(remarks, 'track id (\d+)', 1), '') AS track_id,
       coalesce(album_id, track_id) AS player_id
FROM (
    SELECT *, array_to_string(regexp_extract_all(
        regexp_replace(html, '(?is)<script.*?</script>', '', 'g'), '(?s)<!--.*?-->'), '') AS remarks
    FROM {latest_pages}
)
