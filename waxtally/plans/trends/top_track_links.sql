WITH links AS (
    SELECT r.release_id, i.full_url AS shop_url
    FROM {feed_all_items} i
    JOIN {page_release_dates} p ON p.url = i.full_url
    JOIN artists a ON a.artist_name = i.artist_name
    JOIN releases r ON r.artist_id = a.artist_id AND r.release_name = i.item_description
                   AND r.release_type = i.release_type AND r.release_date = p.release_date
    GROUP BY r.release_id, i.full_url
    QUALIFY row_number() OVER (PARTITION BY r.release_id ORDER BY count(*) DESC, i.full_url) = 1
), tracks AS (
    SELECT release_id, release_name, artist, sum(price) AS earned
    FROM {named_sales}
    WHERE release_type = 'track'
    GROUP BY ALL
), entries AS (
    SELECT 'artist' AS chart, artist AS entry_name, release_id FROM tracks WHERE artist IS NOT NULL
    UNION
    SELECT 'genre', genre_name, release_id FROM release_genres JOIN genres USING (genre_id)
)
SELECT chart, entry_name,
       row_number() OVER (PARTITION BY chart, entry_name ORDER BY earned DESC, release_name, release_id)::INT AS pos,
       release_id, release_name, earned::DOUBLE AS revenue, shop_url, player_id
FROM entries
JOIN tracks USING (release_id)
LEFT JOIN links USING (release_id)
LEFT JOIN {page_player_ids} p ON p.url = shop_url
QUALIFY pos <= 3
