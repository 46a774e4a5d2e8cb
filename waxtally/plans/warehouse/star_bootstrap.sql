SELECT sale_day, count(*) AS units, sum(price)::DOUBLE AS revenue, min(sale_id) AS first_sale_id,
       max(sale_id) AS last_sale_id, count(*) - count(country_name) AS without_country,
       count(*) - count(release_name) AS without_release
FROM {named_sales}
GROUP BY sale_day
