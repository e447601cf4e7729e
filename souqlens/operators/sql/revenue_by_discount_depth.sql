WITH d AS (
  SELECT channel, CAST(round(discount_pct * 100.0) AS INTEGER) AS discount_points,
    count(DISTINCT sale_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    coalesce(sum(revenue_aed), 0.0) AS revenue_aed
  FROM dashboard_sales WHERE channel IS NOT NULL AND discount_pct IS NOT NULL
  GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue_aed) OVER (PARTITION BY channel) <> 0
               THEN revenue_aed / sum(revenue_aed) OVER (PARTITION BY channel) END AS revenue_share
FROM d
