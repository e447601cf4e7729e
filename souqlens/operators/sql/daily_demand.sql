WITH h AS (SELECT CAST(CAST(max(sale_date) AS DATE) - CAST(min(sale_date) AS DATE) + 1 AS INTEGER) AS history_days
           FROM dashboard_sales),
u AS (SELECT product_id, store_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM dashboard_sales GROUP BY product_id, store_id)
SELECT product_id, store_id, units, history_days, units / history_days AS mean_daily_units FROM u CROSS JOIN h
