WITH j AS (SELECT l.*, coalesce(d.mean_daily_units, 0.0) AS mean_daily_units
           FROM latest_stock l LEFT JOIN daily_demand d USING (product_id, store_id)),
c AS (SELECT *, CASE WHEN mean_daily_units <> 0 AND stock_on_hand IS NOT NULL
                     THEN stock_on_hand / mean_daily_units END AS days_of_cover FROM j)
SELECT product_id, store_id, snapshot_date, stock_on_hand, reorder_point, lead_time_days, mean_daily_units,
  days_of_cover,
  CASE WHEN stock_on_hand IS NULL THEN 'unknown_stock' WHEN stock_on_hand = 0 THEN 'out_of_stock'
       WHEN stock_on_hand <= reorder_point THEN 'below_reorder_point'
       WHEN days_of_cover < lead_time_days THEN 'short_cover' END AS risk
FROM c
