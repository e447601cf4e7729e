WITH d AS (
  SELECT snapshot_date, product_id, store_id, stock_on_hand, reorder_point, lead_time_days, count(*) AS copies
  FROM inventory_snapshot GROUP BY ALL),
m AS (
  SELECT product_id, store_id,
    median(stock_on_hand) FILTER (WHERE stock_on_hand >= 0 AND stock_on_hand < 9999) AS med
  FROM d GROUP BY product_id, store_id)
SELECT d.*,
  CASE WHEN stock_on_hand < 0 THEN 'negative_stock' WHEN stock_on_hand >= 9999 THEN 'extreme_stock' END AS stock_issue,
  CASE WHEN stock_on_hand < 0 THEN 0 WHEN stock_on_hand >= 9999 THEN CAST(floor(med) AS INTEGER)
       ELSE stock_on_hand END AS new_stock
FROM d LEFT JOIN m USING (product_id, store_id)
