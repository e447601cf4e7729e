SELECT l.product_id, l.store_id, st.store_name, p.category, l.snapshot_date,
  CAST(l.stock_on_hand AS BIGINT) AS on_hand_units
FROM latest_stock l LEFT JOIN store_names st USING (store_id) LEFT JOIN products p USING (product_id)
