-- Leaves out `entry_id`: new ids are free.
WITH sales AS {accepted_sales}
SELECT dimension, entry_name, min(id) AS stored_id, count(*) FILTER (id IS NULL) AS feed_rows
FROM (
    SELECT 'country' AS dimension, country_name AS entry_name, country_id AS id FROM countries
    UNION ALL SELECT 'artist', artist_name, artist_id FROM artists
    UNION ALL SELECT 'genre', genre_name, genre_id FROM genres
    UNION ALL SELECT 'country', country, NULL FROM sales WHERE country IS NOT NULL
    UNION ALL SELECT 'artist', artist_name, NULL FROM sales
    UNION ALL SELECT 'genre', unnest(genre_names), NULL FROM sales
)
GROUP BY ALL
