-- Each artist's and genre's sales, once for every whole hour from their time to four days later.
SELECT * FROM (
    SELECT sale_id, sale_date, 'top_' || rtrim(chart, 's') AS alert_kind, entry_name AS topic,
           date_trunc('hour', sale_date) + to_hours(unnest(range(97))) AS as_of
    FROM {chart_sales}
    WHERE chart IN ('artists', 'genres')
)
WHERE sale_date <= as_of
