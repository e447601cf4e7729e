WITH p AS (SELECT DISTINCT product_id, barcode FROM product_catalog),
b AS (SELECT *, CASE WHEN regexp_full_match(barcode, '[0-9]{1,13}') THEN lpad(barcode, 13, '0') END AS b13 FROM p),
s AS (SELECT *, (SELECT sum(CAST(substr(b13, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)
                 FROM range(1, 13) t(i)) AS ws FROM b)
SELECT product_id, barcode, b13 AS barcode13, b13 IS NOT NULL AND length(barcode) < 13 AS lost_zeros,
  coalesce(b13 IS NOT NULL AND CAST(substr(b13, 13, 1) AS INTEGER) = (10 - ws % 10) % 10, false) AS check_ok
FROM s
