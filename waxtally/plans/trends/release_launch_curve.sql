WITH sales AS {named_sales},
ages AS (
    SELECT * FROM (SELECT release_id, release_type, release_date, unnest(range(28))::INT AS age_days FROM releases)
    WHERE release_type IS NOT NULL AND release_date >= (SELECT min(sale_day) FROM sales)
      AND release_date + age_days <= (SELECT max(sale_day) FROM sales)
)
SELECT a.release_type, age_days, count(DISTINCT a.release_id) AS observed_releases, count(price) AS units,
       coalesce(sum(price), 0)::DOUBLE AS revenue, units / observed_releases AS units_per_release
FROM ages a
LEFT JOIN sales s ON s.release_id = a.release_id AND greatest(s.sale_day - s.release_date, 0) = age_days
GROUP BY a.release_type, age_days
