-- every raw row is told apart: unreadable, dropped as a copy, or kept
WITH parts AS (
  SELECT store_id, qty * selling_price_aed AS raw_aed, -qty * selling_price_aed AS bad_timestamp_aed, 0.0 AS duplicate_order_aed,
    0.0 AS qty_outlier_aed, 0.0 AS price_outlier_aed, 0.0 AS not_paid_aed, 0.0 AS dashboard_aed
  FROM sales_parsed WHERE ts IS NULL
  UNION ALL
  SELECT store_id, qty * selling_price_aed, 0, -qty * selling_price_aed, 0, 0, 0, 0 FROM sales_ranked WHERE copy_no > 1
  UNION ALL
  SELECT store_id, qty * selling_price_aed, 0, 0, (new_qty - qty) * selling_price_aed, new_qty * (new_price - selling_price_aed),
    CASE WHEN new_payment IS DISTINCT FROM 'Paid' THEN -new_qty * new_price ELSE 0 END,
    CASE WHEN new_payment = 'Paid' THEN new_qty * new_price ELSE 0 END
  FROM sales_audited)
SELECT store_id, CAST(round(sum(CAST(raw_aed AS DECIMAL(28,10))), 2) AS DOUBLE) AS raw_aed,
  CAST(round(sum(CAST(bad_timestamp_aed AS DECIMAL(28,10))), 2) AS DOUBLE) AS bad_timestamp_aed,
  CAST(round(sum(CAST(duplicate_order_aed AS DECIMAL(28,10))), 2) AS DOUBLE) AS duplicate_order_aed,
  CAST(round(sum(CAST(qty_outlier_aed AS DECIMAL(28,10))), 2) AS DOUBLE) AS qty_outlier_aed,
  CAST(round(sum(CAST(price_outlier_aed AS DECIMAL(28,10))), 2) AS DOUBLE) AS price_outlier_aed,
  CAST(round(sum(CAST(not_paid_aed AS DECIMAL(28,10))), 2) AS DOUBLE) AS not_paid_aed,
  CAST(round(sum(CAST(dashboard_aed AS DECIMAL(28,10))), 2) AS DOUBLE) AS dashboard_aed
FROM parts GROUP BY store_id
