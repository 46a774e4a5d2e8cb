-- Every sale once for each genre of its release.
SELECT s.*, g.genre_id, g.genre_name
FROM {named_sales} s
JOIN release_genres l ON l.release_id = s.release_id AND s.release_name IS NOT NULL
JOIN genres g ON g.genre_id = l.genre_id
