SELECT order_id, product_id, store_id,
  product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS unknown_product,
  store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) AS unknown_store
FROM sales_raw
WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
   OR store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
