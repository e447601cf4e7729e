SELECT category, coalesce(sum(revenue_aed), 0.0) AS revenue_aed
FROM filter_sales WHERE category IS NOT NULL GROUP BY category
