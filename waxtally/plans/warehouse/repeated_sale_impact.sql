WITH sales AS (
    SELECT sale_date::DATE AS sale_day, sale_price::DECIMAL(18, 2) AS price, false AS repeated,
           row_number() OVER (PARTITION BY sale_date, sale_price, country_id, release_id) > 1 AS copied
    FROM sale_facts
    UNION ALL
    SELECT polled_at::DATE, amount_paid_usd::DECIMAL(18, 2),
           row_number() OVER (PARTITION BY utc_date, url, country, amount_paid_usd, item_description
                              ORDER BY polled_at) > 1,
           false
    FROM {sold_music} SEMI JOIN {accepted_sales} USING (poll_id, event_pos)
)
SELECT sale_day, count(*) AS units, sum(price)::DOUBLE AS revenue,
       count(*) FILTER (repeated) AS repeated_units,
       coalesce(sum(price) FILTER (repeated), 0)::DOUBLE AS repeated_revenue,
       count(*) FILTER (copied) AS copied_units,
       coalesce(sum(price) FILTER (copied), 0)::DOUBLE AS copied_revenue,
       coalesce(100 * sum(price) FILTER (repeated OR copied)
                / nullif(sum(price) FILTER (NOT (repeated OR copied)), 0), 0) AS overstated_pct
FROM sales
GROUP BY sale_day
