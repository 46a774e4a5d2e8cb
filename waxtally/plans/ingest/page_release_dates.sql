WITH described AS (
    SELECT url, fetch_id,
           [element FOR element IN regexp_extract_all(
               regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
               '(?i)<meta\s(?:"[^"]*"|''[^'']*''|[^>])*>')
            IF regexp_matches(element, '\s(?i:name)=["'']?description["''\s>]')][1] AS meta,
           regexp_extract(meta, '(?i)\scontent=("[^"]*"|''[^'']*'')', 1)[2:-2] AS content,
           regexp_extract(content, 'released\s(\d\d?\s[A-Za-z]+\s\d\d\d\d)', 1) AS found
    FROM {latest_pages}
)
SELECT url, fetch_id, nullif(regexp_replace(found, '\s', ' ', 'g'), '') AS date_text,
       try_strptime(date_text, '%d %B %Y')::DATE AS release_date,
       CASE
           WHEN coalesce(content, '') = '' THEN 'no_description'
           WHEN date_text IS NULL THEN 'no_date'
           WHEN release_date IS NULL THEN 'bad_date'
           ELSE 'ok'
       END AS status
FROM described
