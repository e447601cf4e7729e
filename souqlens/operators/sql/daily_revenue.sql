SELECT CAST(sale_date AS DATE) AS day, coalesce(sum(revenue_aed), 0.0) AS revenue_aed
FROM filter_sales WHERE sale_date IS NOT NULL GROUP BY 1
