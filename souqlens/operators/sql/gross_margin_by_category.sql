SELECT category, coalesce(sum(revenue_aed), 0.0) AS revenue_aed,
  coalesce(sum(gross_profit_aed), 0.0) AS gross_profit_aed,
  CASE WHEN coalesce(sum(revenue_aed), 0.0) <> 0 THEN coalesce(sum(gross_profit_aed), 0.0) / sum(revenue_aed) END AS gross_margin
FROM dashboard_sales WHERE category IS NOT NULL GROUP BY category
