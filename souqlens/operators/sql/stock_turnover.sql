WITH sold AS (
  SELECT product_id, store_id, CAST(sum(qty) AS BIGINT) AS units_sold
  FROM clean_sales WHERE payment_status = 'Paid'
  GROUP BY product_id, store_id),
stock AS (
  SELECT product_id, store_id, count(stock_on_hand) AS snapshot_days, avg(stock_on_hand) AS mean_stock
  FROM clean_inventory
  GROUP BY product_id, store_id)
SELECT s.product_id, s.store_id, s.snapshot_days, s.mean_stock,
  coalesce(d.units_sold, 0) AS units_sold,
  CASE WHEN s.mean_stock > 0 THEN coalesce(d.units_sold, 0) / s.mean_stock END AS turnover
FROM stock s LEFT JOIN sold d ON s.product_id = d.product_id AND s.store_id = d.store_id
