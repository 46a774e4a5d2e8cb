SELECT as_of, genre_name, count(*) AS recent_units,
       count(*) FILTER (sale_date <= as_of - INTERVAL 1 HOUR) AS historic_units,
       100 * (recent_units - historic_units) / nullif(historic_units, 0) AS growth_pct, followers
FROM {windowed_sales} JOIN {follower_counts} ON genre_name = topic
WHERE alert_kind = 'top_genre' AND sale_date >= as_of - INTERVAL 48 HOUR
GROUP BY as_of, genre_name, followers
HAVING growth_pct > 20
