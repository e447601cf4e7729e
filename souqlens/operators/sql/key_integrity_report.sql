WITH pk AS (SELECT DISTINCT product_id FROM products), sk AS (SELECT DISTINCT store_id FROM stores)
SELECT 'products' AS table_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS null_keys,
  count(DISTINCT product_id) AS distinct_keys,
  count(*) - count(*) FILTER (WHERE product_id IS NULL) - count(DISTINCT product_id) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS identical_repeat_rows,
  0 AS orphan_product_rows, 0 AS orphan_store_rows
FROM products
UNION ALL
SELECT 'stores', count(*), count(*) FILTER (WHERE store_id IS NULL), count(DISTINCT store_id),
  count(*) - count(*) FILTER (WHERE store_id IS NULL) - count(DISTINCT store_id),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)), 0, 0
FROM stores
UNION ALL
SELECT 'sales_raw', count(*), count(*) FILTER (WHERE order_id IS NULL), count(DISTINCT order_id),
  count(*) - count(*) FILTER (WHERE order_id IS NULL) - count(DISTINCT order_id),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_raw)),
  count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM pk WHERE product_id IS NOT NULL) OR product_id IS NULL),
  count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM sk WHERE store_id IS NOT NULL) OR store_id IS NULL)
FROM sales_raw
UNION ALL
SELECT 'inventory_snapshot', count(*),
  count(*) FILTER (WHERE snapshot_date IS NULL OR product_id IS NULL OR store_id IS NULL),
  count(DISTINCT (snapshot_date, product_id, store_id)) FILTER (WHERE snapshot_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL),
  count(*) - count(*) FILTER (WHERE snapshot_date IS NULL OR product_id IS NULL OR store_id IS NULL)
    - count(DISTINCT (snapshot_date, product_id, store_id)) FILTER (WHERE snapshot_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_snapshot)),
  count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM pk WHERE product_id IS NOT NULL) OR product_id IS NULL),
  count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM sk WHERE store_id IS NOT NULL) OR store_id IS NULL)
FROM inventory_snapshot
UNION ALL
SELECT 'campaign_plan', count(*), count(*) FILTER (WHERE campaign_id IS NULL), count(DISTINCT campaign_id),
  count(*) - count(*) FILTER (WHERE campaign_id IS NULL) - count(DISTINCT campaign_id),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_plan)), 0, 0
FROM campaign_plan
UNION ALL
SELECT 'product_catalog', count(*), count(*) FILTER (WHERE product_id IS NULL), count(DISTINCT product_id),
  count(*) - count(*) FILTER (WHERE product_id IS NULL) - count(DISTINCT product_id),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)),
  count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM pk WHERE product_id IS NOT NULL) OR product_id IS NULL),
  0
FROM product_catalog
