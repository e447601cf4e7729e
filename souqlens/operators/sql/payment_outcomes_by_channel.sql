WITH c AS (SELECT st.channel, s.payment_status, count(*) AS orders
           FROM clean_sales s JOIN stores st USING (store_id) GROUP BY st.channel, s.payment_status)
SELECT channel, payment_status, orders, orders / sum(orders) OVER (PARTITION BY channel) AS share FROM c
