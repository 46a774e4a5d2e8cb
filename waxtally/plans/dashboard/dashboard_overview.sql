SELECT DATE '2025-12-28' AS sale_day, metric, r.entry_name AS leader, coalesce(r.revenue, 0) AS revenue
FROM (VALUES ('genres', 'top_genre'), ('countries', 'top_country'), ('artists', 'top_artist'),
             ('albums', 'top_album'), ('tracks', 'top_track')) m(chart, metric)
LEFT JOIN {daily_rankings} r ON r.chart = m.chart AND r.sale_day = DATE '2025-12-28' AND r.pos = 1
UNION ALL
SELECT DATE '2025-12-28', 'total_sales', NULL, coalesce(sum(price), 0)::DOUBLE
FROM {named_sales}
WHERE sale_day = DATE '2025-12-28'
