WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(sale_date)), max(sale_date), INTERVAL 1 HOUR))
           + INTERVAL 1 HOUR AS as_of
    FROM sale_facts
),
windows AS (
    SELECT as_of, alert_kind, topic, count(*) AS recent,
           count(*) FILTER (sale_date <= as_of - INTERVAL 1 HOUR) AS historic
    FROM {windowed_sales}
    WHERE sale_date >= as_of - INTERVAL 48 HOUR
    GROUP BY ALL
)
SELECT as_of, alert_kind,
       first(topic ORDER BY recent DESC, topic) AS recent_leader, coalesce(max(recent), 0) AS recent_units,
       first(topic ORDER BY historic DESC, topic) FILTER (historic > 0) AS historic_leader,
       coalesce(max(historic), 0) AS historic_units, recent_leader IS DISTINCT FROM historic_leader AS fired
FROM (SELECT as_of, unnest(['top_artist', 'top_genre']) AS alert_kind FROM hours)
LEFT JOIN windows USING (as_of, alert_kind)
GROUP BY as_of, alert_kind
