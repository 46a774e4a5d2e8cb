SELECT 'genre' AS list_kind, genre_name, subscriber_email
FROM subscribers JOIN subscriber_genres USING (subscriber_id) JOIN genres USING (genre_id)
UNION SELECT 'report', NULL, subscriber_email FROM subscribers WHERE subscribe_report
UNION SELECT 'alert', NULL, subscriber_email FROM subscribers WHERE subscribe_alert
