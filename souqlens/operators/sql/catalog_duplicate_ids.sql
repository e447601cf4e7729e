SELECT product_id, count(*) AS n_rows,
  count(DISTINCT (product_id, barcode, product, brand, item, category, price_aed, unit_cost_aed, tax_rate, launch_flag)) AS n_distinct_rows,
  count(DISTINCT price_aed) AS n_prices
FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
