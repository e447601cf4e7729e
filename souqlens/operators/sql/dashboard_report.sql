WITH inv AS (SELECT * FROM dashboard_inventory)
SELECT 'kpi' AS result, label, value FROM (SELECT revenue_aed, gross_profit_aed, CAST(orders AS DOUBLE) AS orders, avg_discount_pct FROM dashboard_kpis)
  UNPIVOT INCLUDE NULLS (value FOR label IN (revenue_aed, gross_profit_aed, orders, avg_discount_pct))
UNION ALL SELECT 'daily_revenue', CAST(day AS VARCHAR), revenue_aed FROM daily_revenue
UNION ALL SELECT 'revenue_by_category', category, revenue_aed FROM revenue_by_category
UNION ALL SELECT 'top_products', product, revenue_aed FROM top_products
UNION ALL SELECT 'on_hand_by_store', store_name, coalesce(sum(on_hand_units), 0) FROM inv WHERE store_name IS NOT NULL GROUP BY store_name
UNION ALL SELECT 'on_hand_by_category', category, coalesce(sum(on_hand_units), 0) FROM inv WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'price_distribution', category || '|' || label, value
  FROM (SELECT category, min, q1, median, q3, max FROM price_distribution) UNPIVOT (value FOR label IN (min, q1, median, q3, max))
