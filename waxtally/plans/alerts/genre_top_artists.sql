SELECT genre_name, row_number() OVER (PARTITION BY genre_name ORDER BY sum(price) DESC, artist)::INT AS pos,
       artist AS artist_name, sum(price)::DOUBLE AS revenue, count(*) AS units
FROM {genre_sales}
WHERE artist IS NOT NULL AND sale_date BETWEEN '2025-12-26 20:00:00' AND '2025-12-28 20:00:00'
GROUP BY genre_name, artist
QUALIFY pos <= 3
