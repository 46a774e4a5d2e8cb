SELECT DISTINCT utc_date, url, country, amount_paid_usd, item_description
FROM {sold_music}
WHERE utc_date IS NOT NULL
