SELECT CAST(min(sale_date) AS DATE) AS first_day, CAST(max(sale_date) AS DATE) AS last_day,
  count(sale_date) AS dated_rows, count(sale_date) > 0 AS any_dated
FROM dashboard_sales
