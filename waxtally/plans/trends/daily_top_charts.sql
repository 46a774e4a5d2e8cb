WITH charted AS (SELECT * FROM {daily_rankings} WHERE pos <= 5)
SELECT c.sale_day, c.chart, c.pos, c.entry_name, c.revenue, c.units, p.pos AS previous_pos
FROM charted c
LEFT JOIN charted p ON p.chart = c.chart AND p.entry_name = c.entry_name AND p.sale_day = c.sale_day - 1
