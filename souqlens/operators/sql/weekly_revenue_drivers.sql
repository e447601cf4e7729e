WITH weeks AS (SELECT s.store_id, s.category, CAST(date_trunc('week', s.sale_date) AS DATE) AS week_start,
    CAST(sum(s.quantity) AS DOUBLE) AS u, sum(s.quantity * CAST(p.base_price_aed AS DOUBLE)) AS v, sum(s.revenue_aed) AS r
  FROM dashboard_sales s JOIN products p USING (product_id) GROUP BY 1, 2, 3),
whole AS (SELECT weeks.* FROM weeks, sale_date_bounds b WHERE week_start >= b.first_day AND week_start + 6 <= b.last_day),
effects AS (SELECT a.store_id, a.category, a.week_start, a.r AS revenue_aed, a.r - b.r AS change_aed,
    b.r * a.u / nullif(b.u, 0) - b.r AS volume_aed, b.r * a.v / nullif(b.v, 0) - b.r * a.u / nullif(b.u, 0) AS mix_aed,
    a.r - b.r * a.v / nullif(b.v, 0) AS discount_aed
  FROM whole a JOIN whole b ON b.store_id = a.store_id AND b.category = a.category AND b.week_start + 7 = a.week_start)
SELECT store_id, category, week_start, CAST(round(CAST(revenue_aed AS DECIMAL(28,10)), 2) AS DOUBLE) AS revenue_aed,
  CAST(round(CAST(change_aed AS DECIMAL(28,10)), 2) AS DOUBLE) AS change_aed,
  CAST(round(CAST(volume_aed AS DECIMAL(28,10)), 2) AS DOUBLE) AS volume_aed,
  CAST(round(CAST(mix_aed AS DECIMAL(28,10)), 2) AS DOUBLE) AS mix_aed,
  CAST(round(CAST(discount_aed AS DECIMAL(28,10)), 2) AS DOUBLE) AS discount_aed
FROM effects
