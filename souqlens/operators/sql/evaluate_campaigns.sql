WITH j AS (SELECT c.campaign_id, c.discount_pct, c.promo_budget_aed, coalesce(t.units, 0.0) AS units,
             coalesce(t.list_value, 0.0) AS lv, coalesce(t.cost, 0.0) AS cost, coalesce(t.unmet_units, 0.0) AS unmet,
             coalesce(t.unknown_stock_pairs, 0) AS unknown_stock_pairs
           FROM campaign_plan c LEFT JOIN campaign_totals t USING (campaign_id)),
s AS (SELECT *, lv * (1.0 - discount_pct / 100.0) AS revenue_aed, lv * discount_pct / 100.0 AS discount_spend_aed FROM j)
SELECT campaign_id, units, revenue_aed, discount_spend_aed,
  CASE WHEN revenue_aed <> 0 THEN (revenue_aed - cost) / revenue_aed END AS gross_margin,
  unmet AS unmet_units, unknown_stock_pairs,
  discount_spend_aed <= promo_budget_aed AS budget_ok,
  coalesce(CASE WHEN revenue_aed <> 0 THEN (revenue_aed - cost) / revenue_aed END >= 0.15, false) AS margin_ok,
  unmet = 0 AS stock_ok,
  discount_spend_aed <= promo_budget_aed AND coalesce(CASE WHEN revenue_aed <> 0 THEN (revenue_aed - cost) / revenue_aed END >= 0.15, false) AND unmet = 0 AS passed
FROM s
