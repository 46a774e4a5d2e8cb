-- Every sale with its exact price and the names that its ids lead to; `artist` is null for compilations.
SELECT s.*, s.sale_price::DECIMAL(18, 2) AS price, s.sale_date::DATE AS sale_day,
       date_trunc('week', s.sale_date)::DATE AS week_start,
       c.country_name, r.release_name, r.release_date, r.release_type, a.artist_name,
       CASE WHEN a.artist_name NOT IN ('Various Artists', 'Various') THEN a.artist_name END AS artist
FROM sale_facts s
LEFT JOIN countries c ON c.country_id = s.country_id
LEFT JOIN releases r ON r.release_id = s.release_id
LEFT JOIN artists a ON a.artist_id = r.artist_id
