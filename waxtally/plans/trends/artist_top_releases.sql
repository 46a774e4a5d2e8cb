SELECT artist AS artist_name, release_type,
       row_number() OVER (PARTITION BY artist, release_type ORDER BY sum(price) DESC, release_name)::INT AS pos,
       release_name, count(*) AS units, sum(price)::DOUBLE AS revenue,
       sum(price) / nullif(sum(sum(price)) OVER (PARTITION BY artist), 0) AS revenue_share
FROM {named_sales}
WHERE artist IS NOT NULL
GROUP BY artist, release_type, release_name
QUALIFY pos <= 3 AND release_type IS NOT NULL
