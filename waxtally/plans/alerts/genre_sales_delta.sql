SELECT genre_name, count(sale_id) AS recent_units,
       count(sale_id) FILTER (sale_date <= '2025-12-28 19:00:00') AS historic_units,
       100 * (recent_units - historic_units) / nullif(historic_units, 0) AS growth_pct,
       coalesce(f.followers, 0) AS followers, coalesce(f.followers > 0 AND growth_pct > 20, false) AS fired
FROM (SELECT DISTINCT genre_name FROM genres)
LEFT JOIN (FROM {genre_sales} WHERE sale_date BETWEEN '2025-12-26 20:00:00' AND '2025-12-28 20:00:00')
    USING (genre_name)
LEFT JOIN {follower_counts} f USING (genre_name)
GROUP BY genre_name, f.followers
