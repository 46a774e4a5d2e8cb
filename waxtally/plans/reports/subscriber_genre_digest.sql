WITH sales AS {genre_sales},
days AS (SELECT genre_name, sale_day, count(*) AS units, sum(price) AS earned FROM sales GROUP BY ALL),
best AS (
    SELECT genre_name, artist
    FROM sales
    WHERE sale_day = DATE '2025-12-27' AND artist IS NOT NULL
    GROUP BY genre_name, artist
    QUALIFY row_number() OVER (PARTITION BY genre_name ORDER BY sum(price) DESC, artist) = 1
)
SELECT subscriber_email, g.genre_name, coalesce(d.units, 0) AS units, coalesce(d.earned, 0)::DOUBLE AS revenue,
       coalesce(100 * (coalesce(d.earned, 0) - p.earned) / nullif(p.earned, 0), 0) AS change_pct,
       coalesce(artist, 'N/A') AS top_artist
FROM subscribers
JOIN subscriber_genres USING (subscriber_id)
JOIN genres g USING (genre_id)
LEFT JOIN days d ON d.genre_name = g.genre_name AND d.sale_day = DATE '2025-12-27'
LEFT JOIN days p ON p.genre_name = g.genre_name AND p.sale_day = DATE '2025-12-26'
LEFT JOIN best ON best.genre_name = g.genre_name
WHERE subscribe_report
