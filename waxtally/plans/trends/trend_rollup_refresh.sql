WITH sales AS {named_sales}, tagged AS {genre_sales}
SELECT sale_day, grain, country_name, genre_name, count(*) AS units, sum(price)::DOUBLE AS revenue
FROM (
    SELECT sale_day, price, 'day' AS grain, NULL AS country_name, NULL AS genre_name FROM sales
    UNION ALL SELECT sale_day, price, 'country', country_name, NULL FROM sales WHERE country_name IS NOT NULL
    UNION ALL SELECT sale_day, price, 'genre', NULL, genre_name FROM tagged
    UNION ALL SELECT sale_day, price, 'country_genre', country_name, genre_name FROM tagged
    WHERE country_name IS NOT NULL
)
GROUP BY ALL
