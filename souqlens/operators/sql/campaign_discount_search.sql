WITH j AS (SELECT c.campaign_id, c.discount_pct AS planned, c.promo_budget_aed, coalesce(t.list_value, 0.0) AS lv,
             coalesce(t.cost, 0.0) AS cost, coalesce(t.unmet_units, 0.0) AS unmet
           FROM campaign_plan c LEFT JOIN campaign_totals t USING (campaign_id)),
tr AS (SELECT j.*, d FROM j, LATERAL (SELECT unnest(generate_series(5, j.planned, 5)) AS d)),
s AS (SELECT *, lv * (1.0 - d / 100.0) AS rev, lv * d / 100.0 AS spend FROM tr),
p AS (SELECT *, spend <= promo_budget_aed AND coalesce(CASE WHEN rev <> 0 THEN (rev - cost) / rev END >= 0.15, false)
        AND unmet = 0 AS passed FROM s),
best AS (SELECT campaign_id, max(d) AS best_d FROM p WHERE passed GROUP BY campaign_id),
pl AS (SELECT campaign_id, lv * (1.0 - planned / 100.0) AS rev, lv * planned / 100.0 AS spend, cost, unmet, promo_budget_aed FROM j)
SELECT c.campaign_id, CAST(b.best_d AS INTEGER) AS best_discount_pct,
  pl.spend <= pl.promo_budget_aed AND coalesce(CASE WHEN pl.rev <> 0 THEN (pl.rev - pl.cost) / pl.rev END >= 0.15, false)
    AND pl.unmet = 0 AS planned_passes,
  pb.rev AS revenue_aed, pb.spend AS discount_spend_aed
FROM campaign_plan c LEFT JOIN best b USING (campaign_id) LEFT JOIN pl USING (campaign_id)
LEFT JOIN p pb ON pb.campaign_id = c.campaign_id AND pb.d = b.best_d
