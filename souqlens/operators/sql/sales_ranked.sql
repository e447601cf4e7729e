SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, order_time NULLS FIRST, product_id NULLS FIRST,
  store_id NULLS FIRST, qty NULLS FIRST, selling_price_aed NULLS FIRST, discount_pct NULLS FIRST,
  payment_status NULLS FIRST, return_flag NULLS FIRST, city_raw NULLS FIRST) AS copy_no
FROM sales_parsed WHERE ts IS NOT NULL
