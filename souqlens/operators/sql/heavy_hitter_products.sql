WITH t AS (SELECT sum(quantity) AS total FROM dashboard_sales),
p AS (SELECT product_id, sum(quantity) AS units FROM dashboard_sales GROUP BY product_id)
SELECT product_id, units / total AS unit_share FROM p CROSS JOIN t WHERE units / total >= 0.01
