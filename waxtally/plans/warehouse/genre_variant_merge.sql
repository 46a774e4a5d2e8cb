WITH spelled AS (
    SELECT *, (SELECT count(*) FROM release_genres l WHERE l.genre_id = g.genre_id) AS uses,
           coalesce(nullif(regexp_replace(lower(genre_name), '[^\p{L}\p{N}]', '', 'g'), ''), '#' || genre_id)
               AS spelling
    FROM genres g
),
merged AS (
    SELECT spelling, first(genre_id ORDER BY uses DESC, genre_name) AS survivor_id,
           first(genre_name ORDER BY uses DESC, genre_name) AS survivor_name
    FROM spelled
    GROUP BY spelling
)
SELECT genre_id, genre_name, survivor_id, survivor_name,
       (SELECT count(DISTINCT release_id) FROM release_genres JOIN spelled v USING (genre_id)
        WHERE v.spelling = merged.spelling) AS merged_releases,
       (SELECT count(DISTINCT subscriber_id) FROM subscriber_genres JOIN spelled v USING (genre_id)
        WHERE v.spelling = merged.spelling) AS merged_followers
FROM spelled JOIN merged USING (spelling)
