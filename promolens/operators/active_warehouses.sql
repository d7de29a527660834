SELECT campaign_id, warehouse_id, warehouse_name, city FROM aw_city
