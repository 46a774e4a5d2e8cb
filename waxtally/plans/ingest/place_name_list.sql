SELECT place, list_sort(list(DISTINCT place_kind)) AS place_kinds, count(*) AS source_rows,
       place IN (SELECT lower(genre_name) FROM genres) AS blocks_genre
FROM (SELECT lower(place_name) AS place, place_kind FROM place_names)
GROUP BY place
