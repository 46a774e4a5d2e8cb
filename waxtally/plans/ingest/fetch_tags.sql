-- The tags of every successful fetch. It knows only the commonest entities.
WITH anchors AS (
    SELECT fetch_id, unnest(regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'), '(?is)<a\s.*?</a>')) AS anchor
    FROM item_pages
),
tags AS (
    SELECT fetch_id,
           regexp_replace(anchor, '<[^>]*>', '', 'g').replace('&#x27;', '''').replace('&quot;', '"')
               .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS tag,
           lower(tag) IN (SELECT lower(place_name) FROM place_names) AS is_place,
           array_to_string([upper(run[1]) || lower(run[2:])
               FOR run IN regexp_extract_all(tag, '[\p{Lu}\p{Ll}]+|[^\p{Lu}\p{Ll}]+')], '') AS title
    FROM anchors
    WHERE regexp_matches(anchor, '(?i:\sclass)=(tag[\s>]|["'']([^"'']*\s)?tag[\s"''])')
)
SELECT url, fetch_id,
       list_sort(coalesce(list(DISTINCT tag) FILTER (NOT is_place), [])) AS genre_tags,
       list_sort(coalesce(list(DISTINCT tag) FILTER (is_place), [])) AS place_tags,
       list_sort(coalesce(list(DISTINCT title) FILTER (NOT is_place), [])) AS genre_names
FROM item_pages LEFT JOIN tags USING (fetch_id)
WHERE http_status = 200
GROUP BY url, fetch_id
