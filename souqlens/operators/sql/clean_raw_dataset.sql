WITH t AS (SELECT * FROM (VALUES ('products'), ('sales_raw'), ('inventory_snapshot')) v(table_name)),
rin AS (SELECT 'products' AS table_name, count(*) AS n FROM products
        UNION ALL SELECT 'sales_raw', count(*) FROM sales_raw
        UNION ALL SELECT 'inventory_snapshot', count(*) FROM inventory_snapshot),
rout AS (SELECT 'products' AS table_name, count(*) AS n FROM clean_products
         UNION ALL SELECT 'sales_raw', count(*) FROM clean_sales
         UNION ALL SELECT 'inventory_snapshot', count(*) FROM clean_inventory),
q AS (SELECT 'sales_raw' AS table_name, count(*) AS n FROM quarantined_sales),
act AS (SELECT table_name, count(*) FILTER (WHERE action = 'drop') AS dropped, count(*) FILTER (WHERE action = 'fix') AS fixed
        FROM issue_log GROUP BY table_name)
SELECT t.table_name, rin.n AS rows_in, rout.n AS rows_out, coalesce(q.n, 0) AS rows_quarantined,
  coalesce(act.dropped, 0) AS rows_dropped, coalesce(act.fixed, 0) AS values_fixed
FROM t JOIN rin USING (table_name) JOIN rout USING (table_name) LEFT JOIN q USING (table_name) LEFT JOIN act USING (table_name)
