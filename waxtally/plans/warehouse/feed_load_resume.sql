WITH sales AS (SELECT *, sale_date::DATE AS day FROM {accepted_sales}),
added AS (
    SELECT 'country' AS kind, min(day) AS day FROM sales ANTI JOIN countries ON country = country_name
    WHERE country IS NOT NULL GROUP BY country
    UNION ALL SELECT 'artist', min(day) FROM sales ANTI JOIN artists USING (artist_name) GROUP BY artist_name
    UNION ALL SELECT 'genre', min(day) FROM (SELECT day, unnest(genre_names) AS genre_name FROM sales)
    ANTI JOIN genres USING (genre_name) GROUP BY genre_name
    UNION ALL SELECT 'release', min(day) FROM sales WHERE stored_id IS NULL
    GROUP BY artist_name, release_name, release_date, release_type
)
SELECT batch_day, polls,
       (SELECT count(*) FROM sales WHERE day = batch_day) AS sales_added,
       (SELECT coalesce(sum(amount_paid_usd::DECIMAL(18, 2)), 0)::DOUBLE FROM sales WHERE day = batch_day)
           AS revenue_added,
       count(*) FILTER (kind = 'country') AS countries_added, count(*) FILTER (kind = 'artist') AS artists_added,
       count(*) FILTER (kind = 'genre') AS genres_added, count(*) FILTER (kind = 'release') AS releases_added
FROM (SELECT polled_at::DATE AS batch_day, count(*) AS polls FROM feed_polls GROUP BY ALL)
LEFT JOIN added ON added.day = batch_day
GROUP BY batch_day, polls
