SELECT date_trunc('hour', sale_date) AS sale_hour, count(*) AS units,
       sum(sale_price::DECIMAL(18, 2))::DOUBLE AS revenue
FROM sale_facts
GROUP BY ALL
