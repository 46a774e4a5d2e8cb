WITH entries AS (
    SELECT date_mode, chart, entry_name,
           (CASE chart WHEN 'artists' THEN count(*) ELSE sum(price) END)::DOUBLE AS amount
    FROM {chart_sales}
    JOIN (VALUES ('day'), ('exact')) m(date_mode) ON date_mode = 'day' OR sale_date = TIMESTAMP '2025-12-27'
    WHERE chart IN ('artists', 'genres', 'countries') AND sale_day = DATE '2025-12-27'
    GROUP BY date_mode, chart, entry_name
)
SELECT date_mode, chart,
       row_number() OVER (PARTITION BY date_mode, chart ORDER BY amount DESC, entry_name)::INT AS pos,
       entry_name, amount
FROM entries
QUALIFY pos <= 5
