SELECT CAST(coalesce(sum(revenue_aed), 0) AS DOUBLE) AS revenue_aed,
  CAST(coalesce(sum(gross_profit_aed), 0) AS DOUBLE) AS gross_profit_aed,
  count(DISTINCT sale_id) AS orders,
  100.0 * sum(discount_pct) / nullif(count(discount_pct), 0) AS avg_discount_pct
FROM filter_sales
