WITH sold AS (SELECT product_id, store_id, CAST(sale_date AS DATE) AS day, sum(quantity) AS units FROM dashboard_sales GROUP BY ALL),
days AS (SELECT i.product_id, i.store_id, i.stock_on_hand, coalesce(s.units, 0) AS units
         FROM clean_inventory i LEFT JOIN sold s ON s.product_id = i.product_id AND s.store_id = i.store_id AND s.day = i.snapshot_date
         WHERE i.stock_on_hand IS NOT NULL),
usual AS (SELECT product_id, store_id, avg(units) AS mean_units FROM days WHERE stock_on_hand <> 0 GROUP BY ALL),
lost AS (SELECT d.product_id, d.store_id, count(*) AS out_days, any_value(u.mean_units) AS mean_units,
           sum(CASE WHEN u.mean_units > d.units THEN u.mean_units - d.units WHEN u.mean_units IS NOT NULL THEN 0 END) AS lost_units
         FROM days d LEFT JOIN usual u USING (product_id, store_id) WHERE d.stock_on_hand = 0 GROUP BY ALL)
SELECT l.*, l.lost_units * CAST(p.base_price_aed AS DOUBLE) AS lost_revenue_aed FROM lost l LEFT JOIN products p USING (product_id)
