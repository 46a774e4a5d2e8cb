-- The sale rows that are loaded, with their genres as stored and the stored release that they match.
SELECT t.*,
       list_distinct([array_to_string([upper(run[1]) || lower(run[2:])
           FOR run IN regexp_extract_all(tag, '[\p{Lu}\p{Ll}]+|[^\p{Lu}\p{Ll}]+')], '')
           FOR tag IN t.genres]) AS genre_names,
       (SELECT min(release_id) FROM releases r
        WHERE r.release_name = t.release_name AND r.release_date = t.release_date
          AND r.release_type = t.release_type AND r.artist_id = a.artist_id) AS stored_id
FROM {feed_transform} t
LEFT JOIN (SELECT artist_name, min(artist_id) AS artist_id FROM artists GROUP BY ALL) a USING (artist_name)
WHERE t.artist_name IS NOT NULL AND release_name IS NOT NULL AND amount_paid_usd IS NOT NULL
