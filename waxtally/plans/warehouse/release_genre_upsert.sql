WITH sales AS {accepted_sales},
seen AS (
    SELECT DISTINCT artist_name, release_name, release_date, release_type, unnest(genre_names) AS genre_name,
           true AS is_seen
    FROM sales
),
linked AS (
    SELECT DISTINCT artist_name, release_name, release_date, release_type, genre_name, true AS is_stored
    FROM sales JOIN release_genres ON release_id = stored_id JOIN genres g USING (genre_id)
)
SELECT artist_name, release_name, release_date, release_type, genre_name,
       CASE WHEN is_seen AND is_stored THEN 'confirmed' WHEN is_seen THEN 'added' ELSE 'kept' END AS link_state
FROM seen FULL JOIN linked USING (artist_name, release_name, release_date, release_type, genre_name)
