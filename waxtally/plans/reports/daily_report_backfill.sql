WITH sales AS {named_sales},
days AS (SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day FROM sales),
totals AS (
    SELECT sale_day, count(price) AS units, coalesce(sum(price), 0) AS earned,
           nullif(lag(units) OVER (ORDER BY sale_day), 0) AS units_before,
           nullif(lag(earned) OVER (ORDER BY sale_day), 0) AS earned_before
    FROM days LEFT JOIN sales USING (sale_day)
    GROUP BY sale_day
),
leaders AS (SELECT * FROM {daily_rankings} WHERE pos = 1)
SELECT d.sale_day AS report_date, d.units AS transactions, earned::DOUBLE AS revenue,
       coalesce(100 * (d.units - units_before) / units_before, 0) AS transactions_change_pct,
       coalesce(100 * (earned - earned_before) / earned_before, 0) AS revenue_change_pct,
       coalesce(g.entry_name, 'N/A') AS top_genre, coalesce(g.revenue, 0) AS top_genre_revenue,
       coalesce(a.entry_name, 'N/A') AS top_artist, coalesce(a.revenue, 0) AS top_artist_revenue,
       coalesce(l.entry_name, 'N/A') AS top_album, coalesce(l.revenue, 0) AS top_album_revenue,
       coalesce(t.entry_name, 'N/A') AS top_track, coalesce(t.revenue, 0) AS top_track_revenue
FROM totals d
LEFT JOIN leaders g ON g.sale_day = d.sale_day AND g.chart = 'genres'
LEFT JOIN leaders a ON a.sale_day = d.sale_day AND a.chart = 'artists'
LEFT JOIN leaders l ON l.sale_day = d.sale_day AND l.chart = 'albums'
LEFT JOIN leaders t ON t.sale_day = d.sale_day AND t.chart = 'tracks'
