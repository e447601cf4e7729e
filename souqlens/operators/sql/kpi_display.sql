SELECT format('{:,.2f}', round(CAST(revenue_aed AS DECIMAL(38,10)), 2)) AS revenue_text,
  format('{:,.2f}', round(CAST(gross_profit_aed AS DECIMAL(38,10)), 2)) AS gross_profit_text,
  format('{:,}', orders) AS orders_text,
  CASE WHEN avg_discount_pct IS NOT NULL
       THEN format('{:,.2f}', round(CAST(avg_discount_pct AS DECIMAL(38,10)), 2)) END AS avg_discount_text
FROM dashboard_kpis
