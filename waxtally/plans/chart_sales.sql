-- Every sale once for each chart entry that it counts for.
WITH sales AS {named_sales}
SELECT * FROM (
    SELECT sale_id, sale_date, sale_day, price, 'genres' AS chart, genre_name AS entry_name FROM {genre_sales}
    UNION ALL SELECT sale_id, sale_date, sale_day, price, 'artists', artist FROM sales
    UNION ALL SELECT sale_id, sale_date, sale_day, price, 'countries', country_name FROM sales
    UNION ALL SELECT sale_id, sale_date, sale_day, price, release_type || 's', release_name FROM sales
    WHERE release_type IN ('album', 'track')
)
WHERE entry_name IS NOT NULL
