SELECT campaign_id, campaign_name, campaign_date, skus, product_names, cities, budget_maker, budget_growth FROM camp
