-- every forecast day is a row here
WITH days AS (SELECT l.product_id, l.store_id, l.stock_on_hand, coalesce(d.mean_daily_units, 0) AS daily, p.category,
    CAST(unnest(generate_series(l.snapshot_date + 1, (SELECT max(end_date) FROM campaign_plan), INTERVAL 1 DAY)) AS DATE) AS day
  FROM latest_stock l LEFT JOIN daily_demand d USING (product_id, store_id) LEFT JOIN products p USING (product_id)),
sold AS (SELECT days.*, o.day IS NOT NULL AS promoted, daily * CASE WHEN o.day IS NOT NULL THEN 1.2 ELSE 1 END AS demand
  FROM days LEFT JOIN campaign_overlap o ON o.store_id = days.store_id AND o.category = days.category AND o.day = days.day),
running AS (SELECT *, sum(demand) OVER (PARTITION BY product_id, store_id ORDER BY day) AS so_far FROM sold),
pairs AS (SELECT product_id, store_id, count(*) FILTER (WHERE promoted) AS promoted_days, sum(demand) AS demand_units,
    min(day) FILTER (WHERE so_far - stock_on_hand > 0.000001) AS stockout_date
  FROM running GROUP BY product_id, store_id)
SELECT product_id, store_id, l.stock_on_hand, CAST(coalesce(promoted_days, 0) AS INTEGER) AS promoted_days,
  coalesce(demand_units, 0.0) AS demand_units, stockout_date,
  CASE WHEN coalesce(demand_units, 0) - l.stock_on_hand > 0.000001 THEN demand_units - l.stock_on_hand
       WHEN l.stock_on_hand IS NOT NULL THEN 0 END AS shortfall_units
FROM latest_stock l LEFT JOIN pairs USING (product_id, store_id)
