SELECT campaign_id, city FROM campaign_cities
