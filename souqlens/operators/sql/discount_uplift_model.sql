WITH r AS (SELECT category, CAST(quantity AS DOUBLE) AS y, discount_pct * 100.0 AS d
           FROM dashboard_sales WHERE category IS NOT NULL AND discount_pct IS NOT NULL),
f AS (SELECT category, count(*) AS n, regr_slope(y, d) AS slope, regr_intercept(y, d) AS icpt, avg(y) AS mean_y,
        var_pop(d) AS var_d FROM r GROUP BY category)
SELECT category, n, CASE WHEN var_d > 0 THEN icpt ELSE mean_y END AS intercept,
  CASE WHEN var_d > 0 THEN slope END AS slope,
  CASE WHEN var_d > 0 AND icpt <> 0 THEN 5.0 * slope / icpt END AS uplift_per_5pp
FROM f
