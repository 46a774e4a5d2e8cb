WITH days AS (
    SELECT *, lag(revenue, 1, 0) OVER by_date AS revenue_before, lag(transactions, 1, 0) OVER by_date AS units_before
    FROM {daily_report_backfill}
    WINDOW by_date AS (ORDER BY report_date)
),
sections AS (
    SELECT report_date, 'summary' AS section, [
        printf('Total Sales: $%.2f', revenue),
        printf('Total Transactions: %d', transactions),
        printf('Top Genre: %s ($%.2f)', top_genre, top_genre_revenue),
        printf('Top Artist: %s ($%.2f)', top_artist, top_artist_revenue),
        printf('Top Album: %s ($%.2f)', top_album, top_album_revenue),
        printf('Top Track: %s ($%.2f)', top_track, top_track_revenue)
    ] AS lines
    FROM days
    UNION ALL
    SELECT report_date, 'comparison', [
        printf('Total Sales: $%.2f against $%.2f (%.1f%%)', revenue, revenue_before, revenue_change_pct),
        printf('Total Transactions: %d against %d (%.1f%%)', transactions, units_before, transactions_change_pct)
    ]
    FROM days
)
SELECT report_date, section, generate_subscripts(lines, 1)::INT AS pos, unnest(lines) AS line FROM sections
