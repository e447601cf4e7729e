WITH p AS (
  SELECT 'store_name' AS facet, store_name AS value FROM dashboard_sales
  UNION SELECT 'category', category FROM dashboard_sales
  UNION SELECT 'channel', channel FROM dashboard_sales),
d AS (SELECT DISTINCT facet, value FROM p WHERE value IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position FROM d
UNION ALL
SELECT * FROM (VALUES ('store_name', 'All', 0), ('category', 'All', 0), ('channel', 'All', 0)) t(facet, value, position)
