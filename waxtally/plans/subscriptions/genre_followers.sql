SELECT genre_id, row_number() OVER (ORDER BY genre_id)::INT AS pos, genre_name,
       (SELECT count(*) FROM subscriber_genres f WHERE f.genre_id = g.genre_id) AS followers,
       genre_id IN (SELECT genre_id FROM subscriber_genres) AS is_subscribed,
       (SELECT count(*) FROM releases JOIN release_genres l USING (release_id) WHERE l.genre_id = g.genre_id)
           AS release_count,
       coalesce(sold, 0) AS units, coalesce(earned, 0)::DOUBLE AS revenue
FROM genres g
LEFT JOIN (SELECT genre_id, count(*) AS sold, sum(price) AS earned FROM {genre_sales} GROUP BY ALL) USING (genre_id)
