SELECT artist_name, release_name, release_date, release_type, list(genre_name ORDER BY genre_name) AS linked
FROM {release_genre_upsert}
GROUP BY ALL
