SELECT * FROM dashboard_inventory
ORDER BY store_name NULLS FIRST, product_id NULLS FIRST, store_id NULLS FIRST LIMIT 30
