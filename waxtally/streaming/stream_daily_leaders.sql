SELECT sale_day, transactions, earned AS revenue,
       max(entry_name) FILTER (chart = 'genres') AS top_genre,
       max(entry_name) FILTER (chart = 'countries') AS top_country,
       max(entry_name) FILTER (chart = 'artists') AS top_artist,
       max(entry_name) FILTER (chart = 'albums') AS top_album,
       max(entry_name) FILTER (chart = 'tracks') AS top_track
FROM (SELECT sale_day, count(*) AS transactions, sum(price)::DOUBLE AS earned FROM {named_sales} GROUP BY ALL)
LEFT JOIN (FROM {daily_rankings} WHERE pos = 1) USING (sale_day)
GROUP BY ALL
