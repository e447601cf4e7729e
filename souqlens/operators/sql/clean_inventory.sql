SELECT snapshot_date, product_id, store_id, new_stock AS stock_on_hand, reorder_point, lead_time_days
FROM inventory_audited
