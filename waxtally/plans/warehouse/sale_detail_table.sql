SELECT sale_id, sale_date, sale_day, hour(sale_date)::INT AS hour_of_day, sale_price, country_name, release_name,
       release_date, release_type, artist_name, coalesce(linked, []) AS genres
FROM {named_sales}
LEFT JOIN (
    SELECT release_id, list(genre_name ORDER BY genre_name) AS linked
    FROM releases JOIN release_genres USING (release_id) JOIN genres USING (genre_id)
    GROUP BY release_id
) USING (release_id)
