SELECT DISTINCT c.campaign_id, s.store_id FROM campaign_plan c JOIN stores s
  ON (c.city = s.city OR c.city = 'All') AND (c.channel = s.channel OR c.channel = 'All')
