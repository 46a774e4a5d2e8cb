SELECT subscriber_email,
       regexp_full_match(subscriber_email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+') AS passes_form,
       regexp_full_match(subscriber_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS passes_database,
       count(subscriber_id) = 0 AS new_user, count(DISTINCT change_id) AS change_count
FROM subscription_changes FULL JOIN subscribers USING (subscriber_email)
WHERE subscriber_email IS NOT NULL
GROUP BY ALL
