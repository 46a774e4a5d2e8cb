WITH windows AS (
    SELECT DISTINCT (feed ->> 'start_date')::BIGINT AS opens, (feed ->> 'end_date')::BIGINT AS closes
    FROM {feed_documents}
    WHERE status = 'ok' AND closes > opens
)
SELECT make_timestamp(w.closes * 1000000) AS gap_start, make_timestamp(min(n.opens) * 1000000) AS gap_end,
       min(n.opens) - w.closes AS gap_seconds
FROM windows w
JOIN windows n ON n.opens > w.closes
WHERE NOT EXISTS (FROM windows o WHERE o.opens <= w.closes AND o.closes > w.closes)
GROUP BY w.closes
