SELECT city, channel, coalesce(sum(revenue_aed), 0.0) AS revenue_aed,
  coalesce(sum(gross_profit_aed), 0.0) AS gross_profit_aed, count(DISTINCT sale_id) AS orders,
  100.0 * sum(discount_pct) / nullif(count(discount_pct), 0) AS avg_discount_pct
FROM dashboard_sales WHERE city IS NOT NULL AND channel IS NOT NULL GROUP BY city, channel
