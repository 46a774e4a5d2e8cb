SELECT *, units / sum(units) OVER (PARTITION BY country_name) AS unit_share,
       row_number() OVER (PARTITION BY country_name ORDER BY units DESC, day_of_week, hour_of_day) = 1 AS is_peak
FROM (
    SELECT country_name, isodow(sale_date)::INT AS day_of_week, hour(sale_date)::INT AS hour_of_day,
           count(*) AS units, sum(price)::DOUBLE AS revenue
    FROM {named_sales}
    WHERE country_name IS NOT NULL
    GROUP BY ALL
)
