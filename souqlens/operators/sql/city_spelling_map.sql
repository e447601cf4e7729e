SELECT city_raw,
  CASE lower(trim(regexp_replace(city_raw, '[\s\p{Z}]+', ' ', 'g')))
       WHEN 'dubai' THEN 'Dubai' WHEN 'dubayy' THEN 'Dubai' WHEN 'abu dhabi' THEN 'Abu Dhabi'
       WHEN 'sharjah' THEN 'Sharjah' END AS customer_city,
  count(*) AS rows
FROM sales_raw GROUP BY city_raw
