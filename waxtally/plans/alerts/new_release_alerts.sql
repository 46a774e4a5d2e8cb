WITH new AS (
    SELECT release_id, release_name, count(sale_id) AS units
    FROM releases LEFT JOIN sale_facts USING (release_id)
    WHERE release_date BETWEEN '2025-12-22' AND '2025-12-28'
    GROUP BY ALL
)
SELECT subscriber_email,
       row_number() OVER (PARTITION BY subscriber_email ORDER BY units DESC, release_name, release_id)::INT AS pos,
       release_id, release_name, units, list(genre_name ORDER BY genre_name) AS matched_genres
FROM new
JOIN release_genres USING (release_id)
JOIN genres USING (genre_id)
JOIN subscriber_genres USING (genre_id)
JOIN subscribers USING (subscriber_id)
GROUP BY subscriber_email, release_id, release_name, units
QUALIFY pos <= 3
