SELECT product_id, store_id, snapshot_date, stock_on_hand, reorder_point, lead_time_days
FROM clean_inventory
QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY snapshot_date DESC) = 1
