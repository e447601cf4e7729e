SELECT s.store_id, st.store_name, st.city, st.channel, count(*) AS orders,
  count(*) FILTER (WHERE s.return_flag = 1) AS returned,
  count(*) FILTER (WHERE s.return_flag = 1) / count(*) AS return_rate
FROM clean_sales s JOIN store_names st USING (store_id)
GROUP BY s.store_id, st.store_name, st.city, st.channel
