WITH log AS (SELECT table_name, issue_type, count(*) AS issues FROM issue_log GROUP BY ALL),
before AS (SELECT 'products' AS table_name, count(*) AS n FROM products
           UNION ALL SELECT 'sales_raw', count(*) FROM sales_raw
           UNION ALL SELECT 'inventory_snapshot', count(*) FROM inventory_snapshot),
after AS (SELECT 'products' AS table_name, count(*) AS n FROM clean_products
          UNION ALL SELECT 'sales_raw', count(*) FROM clean_sales
          UNION ALL SELECT 'inventory_snapshot', count(*) FROM clean_inventory)
SELECT log.table_name, log.issue_type, b.n AS rows_before, a.n AS rows_after, log.issues,
  log.issues / b.n AS issue_rate
FROM log JOIN before b USING (table_name) JOIN after a USING (table_name)
