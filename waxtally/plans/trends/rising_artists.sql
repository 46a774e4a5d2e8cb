WITH sales AS {named_sales},
weekly AS (
    SELECT week_start, artist, count(*) AS units, count(DISTINCT country_id) AS buyer_countries,
           row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, artist) AS pos
    FROM sales
    WHERE artist IS NOT NULL
    GROUP BY week_start, artist
)
SELECT w.week_start, w.artist AS artist_name, w.units, coalesce(p.units, 0) AS previous_units,
       100 * (w.units - p.units) / p.units AS growth_pct, w.buyer_countries
FROM weekly w
LEFT JOIN weekly p ON p.artist = w.artist AND p.week_start = w.week_start - 7
WHERE w.units >= 10 AND w.units >= 2 * coalesce(p.units, 0)
  AND w.week_start > (SELECT min(week_start) FROM sales)
  AND NOT EXISTS (FROM weekly e WHERE e.artist = w.artist AND e.week_start < w.week_start AND e.pos <= 5)
