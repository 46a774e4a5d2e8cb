WITH market AS (SELECT week_start, sum(price) AS whole FROM {named_sales} GROUP BY ALL),
sold AS (SELECT genre_name, week_start, count(*) AS units, sum(price) AS earned FROM {genre_sales} GROUP BY ALL),
weeks AS (SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM market),
grid AS (SELECT genre_name, unnest((FROM weeks))::DATE AS week_start FROM (SELECT DISTINCT genre_name FROM sold)),
filled AS (
    SELECT genre_name, week_start, coalesce(units, 0) AS units, coalesce(earned, 0) AS now, whole,
           nullif(lag(earned) OVER (PARTITION BY genre_name ORDER BY week_start), 0) AS before
    FROM grid LEFT JOIN sold USING (genre_name, week_start) LEFT JOIN market USING (week_start)
)
SELECT genre_name, week_start, units, now::DOUBLE AS revenue,
       coalesce(100 * now / nullif(whole, 0), 0) AS share_pct,
       coalesce(100 * (now - before) / before, 0) AS change_pct
FROM filled
