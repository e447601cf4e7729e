WITH u AS (SELECT product_id,
             (CAST(('0x' || substr(md5('42:inventory:' || product_id), 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0 AS u
           FROM products)
SELECT product_id, u FROM u
QUALIFY row_number() OVER (ORDER BY u, product_id) <= (SELECT floor(count(*) / 2) FROM products)
