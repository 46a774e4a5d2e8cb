SELECT s.*, coalesce(ids, []) AS genre_ids, coalesce(names, []) AS genre_names, ids IS NOT NULL AS genre_alerts
FROM subscribers s
LEFT JOIN (
    SELECT subscriber_id, list(genre_id ORDER BY genre_id) AS ids, list(genre_name ORDER BY genre_id) AS names
    FROM subscriber_genres JOIN genres USING (genre_id)
    GROUP BY subscriber_id
) USING (subscriber_id)
