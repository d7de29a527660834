SELECT campaign_id, max_warehouses_sold, coverage_pct FROM coverage
