SELECT CAST(order_time AS DATE) AS day, store_id, sum(qty * selling_price_aed) AS revenue_aed,
  count(DISTINCT order_id) AS orders
FROM clean_sales WHERE payment_status = 'Paid' GROUP BY 1, 2
