WITH sold AS (SELECT release_id, count(*) AS sales, sum(price) AS earned FROM {named_sales} GROUP BY ALL)
SELECT genre_name, release_type, count(*) AS release_count, count(sales) AS sold_releases,
       coalesce(sum(sales), 0)::BIGINT AS units, coalesce(sum(earned), 0)::DOUBLE AS revenue,
       revenue / nullif(units, 0) AS mean_price
FROM releases
JOIN release_genres USING (release_id)
JOIN genres USING (genre_id)
LEFT JOIN sold USING (release_id)
WHERE release_type IS NOT NULL
GROUP BY genre_name, release_type
