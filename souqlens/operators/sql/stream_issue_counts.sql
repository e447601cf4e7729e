SELECT issue_type, count(*) AS issues FROM issue_log WHERE table_name = 'sales_raw' GROUP BY issue_type
