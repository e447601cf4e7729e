SELECT p.category, count(*) AS orders, count(*) FILTER (WHERE s.return_flag = 1) AS returned,
  count(*) FILTER (WHERE s.return_flag = 1) / count(*) AS return_rate
FROM clean_sales s JOIN clean_products p USING (product_id) GROUP BY p.category
