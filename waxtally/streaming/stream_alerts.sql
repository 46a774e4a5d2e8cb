WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(sale_date)), max(sale_date), INTERVAL 1 HOUR)) AS as_of
    FROM sale_facts
),
decisions AS (SELECT as_of, min(sale_id) AS decided_by FROM hours JOIN sale_facts ON sale_date > as_of GROUP BY ALL),
windows AS (
    SELECT as_of, alert_kind, topic, count(*) AS recent_units,
           count(*) FILTER (sale_date <= as_of - INTERVAL 1 HOUR) AS historic_units
    FROM {windowed_sales} JOIN decisions USING (as_of)
    WHERE sale_date >= as_of - INTERVAL 48 HOUR AND sale_id < decided_by
    GROUP BY ALL
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY as_of, alert_kind ORDER BY recent_units DESC, topic) = 1
    AND (row_number() OVER (PARTITION BY as_of, alert_kind ORDER BY historic_units DESC, topic) > 1
         OR historic_units = 0)
UNION ALL
SELECT as_of, 'genre_growth', topic, recent_units, historic_units
FROM windows JOIN {follower_counts} ON genre_name = topic
WHERE alert_kind = 'top_genre' AND historic_units > 0 AND 5 * recent_units > 6 * historic_units
