WITH entries AS (
    SELECT chart, entry_name, (CASE chart WHEN 'artists' THEN count(*) ELSE sum(price) END)::DOUBLE AS amount
    FROM {chart_sales}
    WHERE chart IN ('artists', 'genres', 'countries') AND sale_date BETWEEN '2025-11-05' AND '2025-12-28'
    GROUP BY chart, entry_name
    UNION ALL
    SELECT 'release_types', release_type, count(*) FROM releases WHERE release_type IS NOT NULL GROUP BY ALL
)
SELECT chart, entry_name, row_number() OVER (PARTITION BY chart ORDER BY amount DESC, entry_name)::INT AS pos,
       amount
FROM entries
QUALIFY pos <= 5 OR chart = 'release_types'
UNION ALL
SELECT 'hours', label, row_number() OVER (ORDER BY label)::INT, count(*)
FROM (SELECT strftime(sale_date, '%Y-%m-%d %H:00') AS label FROM sale_facts
      WHERE sale_date BETWEEN '2025-11-05' AND '2025-12-28')
GROUP BY label
