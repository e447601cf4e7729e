SELECT s.order_id, s.order_time, s.product_id, s.selling_price_aed, CAST(p.base_price_aed AS DOUBLE) AS base_price_aed,
  s.selling_price_aed / CAST(p.base_price_aed AS DOUBLE) AS price_ratio
FROM sales_raw s JOIN products p USING (product_id)
WHERE s.selling_price_aed > p.base_price_aed * 1.5
