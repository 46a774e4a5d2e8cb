SELECT alert_kind, topic,
       CASE alert_kind
           WHEN 'top_artist' THEN 'Top Artist Change Alert'
           WHEN 'top_genre' THEN 'Top Genre Change Alert'
           ELSE topic || ' Growth Alert'
       END AS subject,
       CASE alert_kind
           WHEN 'top_artist' THEN e'The artist with the most sales in the last 48.0 hours has changed!\n'
               || 'The new number 1 artist is ' || topic || '.'
           WHEN 'top_genre' THEN e'The genre with the most sales in the last 48.0 hours has changed!\n'
               || 'The new number 1 genre is ''' || topic || '''.'
           ELSE 'Your subscribed genre ''' || topic || ''' has seen a' || e'\n        '
               || printf('%.1f', growth_pct) || e'% increase in sales in the last 60 minutes!\n\n'
               || e'The current top selling artists\n        in ' || topic || e' are:\n' || artist_lines
       END AS body
FROM {fired_alerts}
