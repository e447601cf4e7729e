WITH cat AS (SELECT product_id, min(item) AS item, min(product) AS product FROM product_catalog GROUP BY product_id)
SELECT s.order_id AS sale_id, s.order_time AS sale_date, s.product_id,
  CASE WHEN cp.product_id IS NOT NULL THEN coalesce(cat.product, concat_ws(' ', cp.brand, s.product_id)) END AS product,
  cp.brand AS brand,
  CASE WHEN cp.product_id IS NOT NULL THEN cat.item END AS item,
  cp.category AS category, s.store_id, st.store_name, st.city, st.channel,
  s.qty AS quantity, s.selling_price_aed AS unit_price, s.discount_pct / 100.0 AS discount_pct,
  s.qty * s.selling_price_aed AS revenue_aed,
  s.qty * (s.selling_price_aed - CAST(cp.unit_cost_aed AS DOUBLE)) AS gross_profit_aed
FROM clean_sales s
LEFT JOIN store_names st ON st.store_id = s.store_id
LEFT JOIN clean_products cp ON cp.product_id = s.product_id
LEFT JOIN cat ON cat.product_id = s.product_id
WHERE s.payment_status = 'Paid'
