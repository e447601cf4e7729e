SELECT CAST(sale_date AS DATE) AS day, store_id, category, count(*) AS orders, coalesce(sum(revenue_aed), 0.0) AS revenue_aed,
  coalesce(sum(gross_profit_aed), 0.0) AS gross_profit_aed, coalesce(sum(discount_pct), 0.0) AS discount_sum,
  count(discount_pct) AS discount_rows
FROM dashboard_sales GROUP BY 1, 2, 3
