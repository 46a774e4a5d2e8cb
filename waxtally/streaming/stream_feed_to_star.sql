SELECT artist_name, release_name, release_date, release_type, stored_id IS NULL AS is_new, count(*) AS new_sales,
       sum(amount_paid_usd::DECIMAL(18, 2))::DOUBLE AS new_revenue,
       count(*) + (SELECT count(*) FROM sale_facts WHERE release_id = stored_id) AS total_sales,
       coalesce(linked, []) AS genres
FROM {accepted_sales}
LEFT JOIN {sold_release_genres} USING (artist_name, release_name, release_date, release_type)
GROUP BY artist_name, release_name, release_date, release_type, stored_id, linked
