WITH d AS (SELECT DISTINCT product, product_id FROM product_catalog WHERE product IS NOT NULL AND product_id IS NOT NULL)
SELECT product, count(*) AS n_products, list(product_id ORDER BY product_id) AS product_ids
FROM d GROUP BY product HAVING count(*) >= 2
