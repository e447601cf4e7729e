SELECT b.campaign_id,
  sum(CASE WHEN l.stock_on_hand IS NULL THEN b.baseline_units * 1.2 ELSE least(b.baseline_units * 1.2, l.stock_on_hand) END) AS units,
  sum(CASE WHEN l.stock_on_hand IS NULL THEN b.baseline_units * 1.2 ELSE least(b.baseline_units * 1.2, l.stock_on_hand) END
      * CAST(p.base_price_aed AS DOUBLE)) AS list_value,
  sum(CASE WHEN l.stock_on_hand IS NULL THEN b.baseline_units * 1.2 ELSE least(b.baseline_units * 1.2, l.stock_on_hand) END
      * CAST(p.unit_cost_aed AS DOUBLE)) AS cost,
  sum(b.baseline_units * 1.2 - CASE WHEN l.stock_on_hand IS NULL THEN b.baseline_units * 1.2
      ELSE least(b.baseline_units * 1.2, l.stock_on_hand) END) AS unmet_units,
  count(*) FILTER (WHERE l.stock_on_hand IS NULL) AS unknown_stock_pairs
FROM campaign_baseline b LEFT JOIN clean_products p USING (product_id)
LEFT JOIN latest_stock l ON l.product_id = b.product_id AND l.store_id = b.store_id
GROUP BY b.campaign_id
