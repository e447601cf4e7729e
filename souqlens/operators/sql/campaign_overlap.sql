SELECT store_id, category, day, count(DISTINCT campaign_id) AS active_campaigns
FROM (SELECT s.store_id, p.category, c.campaign_id,
        CAST(unnest(generate_series(c.start_date, c.end_date, INTERVAL 1 DAY)) AS DATE) AS day
      FROM campaign_scope s JOIN campaign_plan c USING (campaign_id)
      JOIN (SELECT DISTINCT category FROM products) p ON p.category = c.category OR c.category = 'All') active
GROUP BY store_id, category, day
