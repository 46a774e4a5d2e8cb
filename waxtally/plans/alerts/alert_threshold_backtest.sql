WITH periods AS (SELECT unnest([24, 48, 96]) AS period_hours),
growth AS (
    SELECT period_hours, as_of, genre_name, followers, count(*) AS recent,
           count(*) FILTER (sale_date <= as_of - INTERVAL 1 HOUR) AS historic
    FROM {windowed_sales}
    JOIN {follower_counts} ON genre_name = topic AND alert_kind = 'top_genre'
    JOIN periods ON sale_date >= as_of - to_hours(period_hours)
    GROUP BY ALL
)
SELECT s.period_hours, threshold_pct, count(as_of) AS alerts, count(DISTINCT genre_name) AS alerted_genres,
       count(DISTINCT as_of) AS alert_hours, coalesce(sum(followers), 0)::BIGINT AS messages
FROM (SELECT period_hours, unnest([10, 20, 50, 100]) AS threshold_pct FROM periods) s
LEFT JOIN growth g
    ON g.period_hours = s.period_hours AND 100 * (recent - historic) / nullif(historic, 0) > threshold_pct
GROUP BY ALL
