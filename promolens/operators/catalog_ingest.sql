SELECT line_no, product_name, sku, campaign_name, cities, budget_maker, budget_growth, campaign_date, status FROM catalog_ok
