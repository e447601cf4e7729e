SELECT order_id, order_time, product_id, store_id, qty, selling_price_aed, discount_pct, payment_status,
  return_flag, city_raw,
  CASE WHEN order_time IS NULL OR regexp_replace(order_time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = ''
       THEN 'missing' ELSE 'unparseable' END AS reason
FROM sales_parsed WHERE ts IS NULL
