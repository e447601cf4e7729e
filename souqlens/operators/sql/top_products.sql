WITH t AS (SELECT product, coalesce(sum(revenue_aed), 0.0) AS revenue_aed
           FROM filter_sales WHERE product IS NOT NULL GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY revenue_aed DESC, product) AS INTEGER) AS rank, product, revenue_aed
FROM t QUALIFY rank <= 10
