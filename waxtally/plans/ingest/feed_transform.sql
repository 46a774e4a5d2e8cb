SELECT poll_id, event_pos, release_type, item_description AS release_name,
       coalesce(nullif(album_title, ''), CASE item_type WHEN 'a' THEN item_description END) AS album_title,
       artist_name, country, amount_paid_usd, genre_tags AS genres, release_date, polled_at AS sale_date,
       year(polled_at)::INT AS sale_year, month(polled_at)::INT AS sale_month
FROM {sold_music}
JOIN {page_release_dates} d ON d.url = full_url
JOIN {page_genre_tags} t ON t.url = full_url
WHERE release_date IS NOT NULL
