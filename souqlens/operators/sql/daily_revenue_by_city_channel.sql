SELECT CAST(sale_date AS DATE) AS day, city, channel, coalesce(sum(revenue_aed), 0.0) AS revenue_aed,
  count(DISTINCT sale_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM dashboard_sales WHERE sale_date IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL
GROUP BY 1, 2, 3
