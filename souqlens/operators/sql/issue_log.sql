WITH flagged AS (
  SELECT a.*,
    a.product_id IS NULL OR a.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS unknown_product,
    a.store_id IS NULL OR a.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) AS unknown_store
  FROM sales_audited a),
rows AS (
  SELECT 'products' AS table_name, product_id AS record_key, 'unit_cost_aed' AS column_name, cost_issue AS issue_type,
    CAST(unit_cost_aed AS VARCHAR) AS old_value, CAST(new_cost AS VARCHAR) AS new_value, 'fix' AS action
  FROM products_audited WHERE cost_issue IS NOT NULL
  UNION ALL
  SELECT 'sales_raw', order_id, 'order_time', 'bad_timestamp', order_time, NULL, 'quarantine' FROM sales_parsed WHERE ts IS NULL
  UNION ALL
  SELECT 'sales_raw', order_id, 'order_id', 'duplicate_order', order_id, NULL, 'drop' FROM sales_ranked WHERE copy_no > 1
  UNION ALL
  SELECT 'sales_raw', order_id, 'qty', 'qty_outlier', CAST(qty AS VARCHAR), CAST(new_qty AS VARCHAR), 'fix' FROM flagged WHERE qty_fix
  UNION ALL
  SELECT 'sales_raw', order_id, 'selling_price_aed', 'price_outlier', CAST(selling_price_aed AS VARCHAR), CAST(new_price AS VARCHAR), 'fix'
  FROM flagged WHERE price_fix
  UNION ALL
  SELECT 'sales_raw', order_id, 'discount_pct', 'missing_discount', CAST(discount_pct AS VARCHAR), CAST(new_discount AS VARCHAR), 'fix'
  FROM flagged WHERE discount_fix
  UNION ALL
  SELECT 'sales_raw', order_id, 'payment_status', 'payment_label', payment_status, new_payment, 'fix'
  FROM flagged WHERE payment_status IS DISTINCT FROM new_payment
  UNION ALL
  SELECT 'sales_raw', order_id, 'city_raw', 'city_variant', city_raw, new_city, 'fix'
  FROM flagged WHERE city_raw IS DISTINCT FROM new_city
  UNION ALL
  SELECT 'sales_raw', order_id, 'product_id', 'unknown_product', product_id, product_id, 'flag' FROM flagged WHERE unknown_product
  UNION ALL
  SELECT 'sales_raw', order_id, 'store_id', 'unknown_store', store_id, store_id, 'flag' FROM flagged WHERE unknown_store
  UNION ALL
  SELECT 'inventory_snapshot', concat_ws('|', CAST(snapshot_date AS VARCHAR), product_id, store_id), 'stock_on_hand', stock_issue,
    CAST(stock_on_hand AS VARCHAR), CAST(new_stock AS VARCHAR), 'fix'
  FROM inventory_audited WHERE stock_issue IS NOT NULL
  UNION ALL
  SELECT 'inventory_snapshot', concat_ws('|', CAST(snapshot_date AS VARCHAR), product_id, store_id), '*', 'repeated_row', NULL, NULL, 'drop'
  FROM inventory_audited, range(1, copies) t(i) WHERE copies > 1)
SELECT table_name, record_key, column_name, issue_type, old_value, new_value, action
FROM rows
