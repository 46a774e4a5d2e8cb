WITH documents AS {feed_documents},
readable AS (
    SELECT poll_id, make_timestamp((feed ->> 'start_date')::BIGINT * 1000000) AS window_start,
           make_timestamp((feed ->> 'end_date')::BIGINT * 1000000) AS window_end,
           (feed ->> 'data_delay_sec')::INT AS data_delay_sec,
           count(event_pos) AS event_count, coalesce(sum(len(items)), 0)::BIGINT AS item_count
    FROM documents LEFT JOIN {feed_events} USING (poll_id)
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT poll_id, status, readable.* EXCLUDE (poll_id) FROM documents LEFT JOIN readable USING (poll_id)
