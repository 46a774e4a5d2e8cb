-- Leaves out `sale_id`: new ids are free.
SELECT poll_id, event_pos, sale_date, amount_paid_usd AS sale_price, country AS country_name, artist_name,
       release_name, release_date, release_type, coalesce(linked, []) AS genres
FROM {accepted_sales}
LEFT JOIN {sold_release_genres} USING (artist_name, release_name, release_date, release_type)
