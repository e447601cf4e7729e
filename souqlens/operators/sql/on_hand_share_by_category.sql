WITH c AS (SELECT p.category, CAST(coalesce(sum(l.stock_on_hand), 0) AS BIGINT) AS on_hand_units
           FROM latest_stock l JOIN products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY p.category),
t AS (SELECT sum(on_hand_units) FILTER (WHERE on_hand_units >= 0) AS total FROM c)
SELECT category, on_hand_units,
  CASE WHEN on_hand_units >= 0 AND total <> 0 THEN on_hand_units / total END AS share
FROM c CROSS JOIN t
