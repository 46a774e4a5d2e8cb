WITH sales AS {named_sales},
totals AS (
    SELECT section,
           coalesce(sum(worth) FILTER (sale_day = DATE '2025-12-27'), 0) AS now,
           coalesce(sum(worth) FILTER (sale_day = DATE '2025-12-26'), 0) AS before
    FROM (SELECT sale_day, unnest(['revenue', 'transactions']) AS section, unnest([price, 1]) AS worth FROM sales
          UNION ALL SELECT NULL, unnest(['revenue', 'transactions']), NULL)
    GROUP BY section
),
lines AS (
    SELECT section, unnest([1, 2, 3]) AS pos, unnest(['current', 'previous', 'change_pct']) AS entry_name,
           unnest([now, before, coalesce(100 * (now - before) / nullif(before, 0), 0)]) AS amount
    FROM totals
    UNION ALL
    SELECT section, coalesce(r.pos, 1), coalesce(r.entry_name, 'N/A'), coalesce(r.revenue, 0)
    FROM (VALUES ('genres', 'genres', 5), ('artists', 'artists', 5), ('countries', 'countries', 5),
                 ('albums', 'album', 1), ('tracks', 'track', 1)) s(chart, section, length)
    LEFT JOIN {daily_rankings} r ON r.chart = s.chart AND r.sale_day = DATE '2025-12-27' AND r.pos <= s.length
    UNION ALL
    SELECT 'hours', hour(sale_date), NULL, sum(price) FROM sales WHERE sale_day = DATE '2025-12-27' GROUP BY ALL
)
SELECT DATE '2025-12-27' AS report_date, section, pos::INT AS pos, entry_name, amount::DOUBLE AS amount
FROM lines
