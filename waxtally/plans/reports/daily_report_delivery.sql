WITH day AS (SELECT price FROM {named_sales} WHERE sale_day = DATE '2025-12-27')
SELECT DATE '2025-12-27' AS report_date, subscriber_email, 'Daily Sales Report' AS subject,
       'Please find attached the daily sales report.' AS body, 'daily_sales_report_2025-12-27' AS report_name,
       (SELECT count(*) FROM day) AS transactions,
       (SELECT coalesce(sum(price), 0)::DOUBLE FROM day) AS revenue
FROM subscribers
WHERE subscribe_report
