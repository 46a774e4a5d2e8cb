SELECT date_trunc('hour', polled_at) AS poll_hour, count(*) AS item_count, avg(lag) AS mean_lag,
       max(lag) AS max_lag, count(*) FILTER (lag > 1800) AS late_items,
       count(*) FILTER (sold_at::DATE <> polled_at::DATE) AS other_day_items
FROM (
    SELECT polled_at, make_timestamp(floor(utc_date)::BIGINT * 1000000) AS sold_at,
           date_diff('second', sold_at, polled_at) AS lag
    FROM {sold_music}
    WHERE utc_date IS NOT NULL
)
GROUP BY ALL
