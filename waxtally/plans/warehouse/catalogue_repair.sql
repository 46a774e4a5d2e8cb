WITH cleared AS (
    SELECT r.* REPLACE (a.artist_id AS artist_id) FROM releases r LEFT JOIN artists a ON r.artist_id = a.artist_id
), merged AS (
    SELECT release_id, artist_id,
           CASE WHEN artist_id IS NULL OR release_type IS NULL THEN release_id
                ELSE min(release_id) OVER (PARTITION BY release_name, release_date, artist_id, release_type)
           END AS survivor_id
    FROM cleared
), linked AS (
    SELECT survivor_id, list_sort(list(DISTINCT genre_id)) AS ids
    FROM merged JOIN release_genres USING (release_id) JOIN genres USING (genre_id) GROUP BY ALL
), sold AS (
    SELECT survivor_id, count(*) AS sales, sum(sale_price::DECIMAL(18, 2))::DOUBLE AS earned
    FROM merged JOIN sale_facts USING (release_id) GROUP BY ALL
), remaining AS (
    SELECT survivor_id, artist_id, list_sort(list(release_id))[2:] AS merged_ids FROM merged GROUP BY ALL
)
SELECT survivor_id AS release_id, artist_id, merged_ids, coalesce(ids, []) AS genre_ids,
       coalesce(sales, 0) AS units, coalesce(earned, 0) AS revenue
FROM remaining LEFT JOIN linked USING (survivor_id) LEFT JOIN sold USING (survivor_id)
