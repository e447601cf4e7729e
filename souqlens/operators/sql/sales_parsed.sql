-- raw orders with the parsed order time: NULL unless the text is an exact yyyy-MM-dd HH:mm:ss
SELECT *,
  CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
       THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S') END AS ts
FROM sales_raw
