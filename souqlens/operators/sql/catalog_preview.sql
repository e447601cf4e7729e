SELECT * FROM product_catalog
ORDER BY product_id NULLS FIRST, barcode NULLS FIRST, product NULLS FIRST, brand NULLS FIRST, item NULLS FIRST,
  category NULLS FIRST, price_aed NULLS FIRST, unit_cost_aed NULLS FIRST, tax_rate NULLS FIRST, launch_flag NULLS FIRST
LIMIT 50
