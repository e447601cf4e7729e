WITH v AS (
  SELECT category, CAST(unit_cost_aed AS DOUBLE) / CAST(base_price_aed AS DOUBLE) AS r
  FROM products WHERE unit_cost_aed IS NOT NULL AND unit_cost_aed <= base_price_aed),
c AS (SELECT category, median(r) AS cr FROM v GROUP BY category),
a AS (SELECT median(r) AS ar FROM v)
SELECT p.*,
  NOT (unit_cost_aed IS NOT NULL AND unit_cost_aed <= base_price_aed) AS cost_fix,
  CASE WHEN unit_cost_aed IS NULL THEN 'missing_cost'
       WHEN unit_cost_aed > base_price_aed THEN 'cost_above_price' END AS cost_issue,
  CASE WHEN unit_cost_aed IS NOT NULL AND unit_cost_aed <= base_price_aed THEN unit_cost_aed
       ELSE CAST(round(CAST(CAST(base_price_aed AS DOUBLE) * coalesce(cr, ar) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2))
  END AS new_cost
FROM products p LEFT JOIN c USING (category) CROSS JOIN a
