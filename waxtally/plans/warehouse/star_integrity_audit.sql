-- A rule that does not apply to a table is null there, and UNPIVOT leaves nulls out.
WITH counts AS (
    SELECT 'sale_facts' AS table_name, count(*) - count(DISTINCT row(sale_id)) AS repeated_key,
           count(*) - count(DISTINCT row(sale_price, sale_date, country_id, release_id)) AS repeated_content,
           count(*) FILTER (sale_id IS NULL OR sale_price IS NULL OR sale_date IS NULL) AS missing_value,
           count(*) FILTER (country_id IS NULL OR release_id IS NULL) AS null_reference,
           count(*) FILTER (
               s.country_id IS NOT NULL AND NOT EXISTS (FROM countries p WHERE p.country_id = s.country_id)
               OR s.release_id IS NOT NULL AND NOT EXISTS (FROM releases p WHERE p.release_id = s.release_id)
           ) AS dangling_reference
    FROM sale_facts s
    UNION ALL BY NAME
    SELECT 'releases' AS table_name, count(*) - count(DISTINCT row(release_id)) AS repeated_key,
           count(*) - count(DISTINCT row(release_name, release_date, artist_id, release_type)) AS repeated_content,
           count(*) FILTER (release_id IS NULL OR release_name IS NULL OR release_date IS NULL) AS missing_value,
           count(*) FILTER (artist_id IS NULL OR release_type IS NULL) AS null_reference,
           count(*) FILTER (
               r.artist_id IS NOT NULL AND NOT EXISTS (FROM artists p WHERE p.artist_id = r.artist_id)
           ) AS dangling_reference
    FROM releases r
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, count(*) - count(DISTINCT row(artist_id)) AS repeated_key,
           count(*) - count(DISTINCT row(artist_name)) AS repeated_content,
           count(*) FILTER (artist_id IS NULL OR artist_name IS NULL) AS missing_value
    FROM artists
    UNION ALL BY NAME
    SELECT 'genres' AS table_name, count(*) - count(DISTINCT row(genre_id)) AS repeated_key,
           count(*) - count(DISTINCT row(genre_name)) AS repeated_content,
           count(*) FILTER (genre_id IS NULL OR genre_name IS NULL) AS missing_value
    FROM genres
    UNION ALL BY NAME
    SELECT 'countries' AS table_name, count(*) - count(DISTINCT row(country_id)) AS repeated_key,
           count(*) - count(DISTINCT row(country_name)) AS repeated_content,
           count(*) FILTER (country_id IS NULL OR country_name IS NULL) AS missing_value
    FROM countries
    UNION ALL BY NAME
    SELECT 'subscribers' AS table_name, count(*) - count(DISTINCT row(subscriber_id)) AS repeated_key,
           count(*) - count(DISTINCT row(subscriber_email)) AS repeated_content,
           count(*) FILTER (subscriber_id IS NULL OR subscriber_email IS NULL) AS missing_value,
           count(*) FILTER (
               NOT regexp_full_match(subscriber_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
           ) AS bad_email
    FROM subscribers
    UNION ALL BY NAME
    SELECT 'release_genres' AS table_name, count(*) - count(DISTINCT row(release_id, genre_id)) AS repeated_key,
           count(*) FILTER (release_id IS NULL OR genre_id IS NULL) AS missing_value,
           count(*) FILTER (
               l.release_id IS NOT NULL AND NOT EXISTS (FROM releases p WHERE p.release_id = l.release_id)
               OR l.genre_id IS NOT NULL AND NOT EXISTS (FROM genres p WHERE p.genre_id = l.genre_id)
           ) AS dangling_reference
    FROM release_genres l
    UNION ALL BY NAME
    SELECT 'subscriber_genres' AS table_name,
           count(*) - count(DISTINCT row(subscriber_id, genre_id)) AS repeated_key,
           count(*) FILTER (subscriber_id IS NULL OR genre_id IS NULL) AS missing_value,
           count(*) FILTER (
               l.subscriber_id IS NOT NULL
               AND NOT EXISTS (FROM subscribers p WHERE p.subscriber_id = l.subscriber_id)
               OR l.genre_id IS NOT NULL AND NOT EXISTS (FROM genres p WHERE p.genre_id = l.genre_id)
           ) AS dangling_reference
    FROM subscriber_genres l
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule_name VALUE violations
