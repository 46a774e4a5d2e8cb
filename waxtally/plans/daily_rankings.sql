-- The complete ranking by revenue of every chart on every day.
SELECT sale_day, chart, entry_name, sum(price)::DOUBLE AS revenue, count(*) AS units,
       row_number() OVER (PARTITION BY sale_day, chart ORDER BY sum(price) DESC, entry_name)::INT AS pos
FROM {chart_sales}
GROUP BY sale_day, chart, entry_name
