SELECT * FROM dashboard_sales
WHERE sale_date IS NOT NULL OR NOT EXISTS (SELECT 1 FROM dashboard_sales WHERE sale_date IS NOT NULL)
