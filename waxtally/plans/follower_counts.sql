SELECT genre_name, count(*) AS followers FROM subscriber_genres JOIN genres USING (genre_id) GROUP BY ALL
