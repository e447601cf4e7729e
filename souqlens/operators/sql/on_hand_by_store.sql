SELECT st.store_name, CAST(coalesce(sum(l.stock_on_hand), 0) AS BIGINT) AS on_hand_units
FROM latest_stock l JOIN store_names st USING (store_id) GROUP BY st.store_name
