SELECT k.*, p.base_price_aed AS base,
  p.product_id IS NOT NULL AS known_product,
  qty > 12 AS qty_fix,
  p.product_id IS NOT NULL AND selling_price_aed > p.base_price_aed * 1.5 AS price_fix,
  p.product_id IS NOT NULL AND discount_pct IS NULL AS discount_fix,
  CASE WHEN qty > 12 THEN 12 ELSE qty END AS new_qty,
  CASE WHEN p.product_id IS NOT NULL AND selling_price_aed > p.base_price_aed * 1.5
       THEN CAST(round(CAST(p.base_price_aed AS DECIMAL(18,2)) * (100 - CAST(coalesce(discount_pct, 0) AS DECIMAL(12,6))) * 0.01, 2) AS DOUBLE)
       ELSE selling_price_aed END AS new_price,
  CASE WHEN p.product_id IS NOT NULL AND discount_pct IS NULL
       THEN CASE WHEN selling_price_aed > p.base_price_aed * 1.5 THEN 0.0
                 ELSE floor(100.0 * (1.0 - selling_price_aed / CAST(p.base_price_aed AS DOUBLE)) + 0.5) END
       ELSE discount_pct END AS new_discount,
  CASE lower(regexp_replace(payment_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
       WHEN 'paid' THEN 'Paid' WHEN 'failed' THEN 'Failed' WHEN 'refunded' THEN 'Refunded' END AS new_payment,
  CASE lower(trim(regexp_replace(city_raw, '[\s\p{Z}]+', ' ', 'g')))
       WHEN 'dubai' THEN 'Dubai' WHEN 'dubayy' THEN 'Dubai' WHEN 'abu dhabi' THEN 'Abu Dhabi'
       WHEN 'sharjah' THEN 'Sharjah' END AS new_city
FROM sales_ranked k LEFT JOIN products p USING (product_id)
WHERE copy_no = 1
