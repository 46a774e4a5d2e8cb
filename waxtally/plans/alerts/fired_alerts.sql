WITH windows AS (
    SELECT 'top_' || rtrim(chart, 's') AS alert_kind, entry_name, count(*) AS recent,
           count(*) FILTER (sale_date <= '2025-12-28 19:00:00') AS historic
    FROM {chart_sales}
    WHERE chart IN ('artists', 'genres') AND sale_date BETWEEN '2025-12-26 20:00:00' AND '2025-12-28 20:00:00'
    GROUP BY ALL
)
SELECT alert_kind, first(entry_name ORDER BY recent DESC, entry_name) AS topic, NULL::DOUBLE AS growth_pct,
       NULL::VARCHAR[] AS top_artists, NULL::VARCHAR AS artist_lines
FROM windows
GROUP BY alert_kind
HAVING topic IS DISTINCT FROM first(entry_name ORDER BY historic DESC, entry_name) FILTER (historic > 0)
UNION ALL
SELECT 'genre_growth', genre_name, growth_pct,
       coalesce(list(artist_name ORDER BY pos) FILTER (pos IS NOT NULL), []),
       coalesce(string_agg(printf('  - %s: $%.2f', artist_name, revenue) || chr(10), '' ORDER BY pos), '')
FROM {genre_sales_delta} LEFT JOIN {genre_top_artists} USING (genre_name)
WHERE fired
GROUP BY ALL
