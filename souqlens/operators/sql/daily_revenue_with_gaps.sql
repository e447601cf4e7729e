WITH d AS (SELECT CAST(sale_date AS DATE) AS day, revenue_aed, sale_id FROM filter_sales WHERE sale_date IS NOT NULL),
g AS (SELECT day, sum(revenue_aed) AS revenue_aed, count(DISTINCT sale_id) AS orders FROM d GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d HAVING count(*) > 0)
SELECT cal.day, coalesce(g.revenue_aed, 0.0) AS revenue_aed, coalesce(g.orders, 0) AS orders
FROM cal LEFT JOIN g USING (day)
