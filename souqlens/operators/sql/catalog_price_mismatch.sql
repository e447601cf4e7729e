WITH d AS (SELECT DISTINCT product_id, price_aed FROM product_catalog)
SELECT d.product_id, d.price_aed, p.base_price_aed,
  100.0 * (CAST(d.price_aed AS DOUBLE) - CAST(p.base_price_aed AS DOUBLE)) / CAST(p.base_price_aed AS DOUBLE) AS diff_pct
FROM d JOIN products p USING (product_id) WHERE d.price_aed <> p.base_price_aed
