WITH sales AS (
    SELECT *, (SELECT date_trunc('hour', max(sale_date)) + INTERVAL 1 HOUR FROM sale_facts) AS as_of
    FROM {genre_sales}
)
SELECT genre_name, as_of, row_number() OVER (ORDER BY count(*) DESC, genre_name)::INT AS pos,
       count(*) AS recent_units, count(*) FILTER (sale_date <= as_of - INTERVAL 1 HOUR) AS historic_units,
       100 * (recent_units - historic_units) / nullif(historic_units, 0) AS growth_pct
FROM sales
WHERE sale_date >= as_of - INTERVAL 48 HOUR
GROUP BY genre_name, as_of
