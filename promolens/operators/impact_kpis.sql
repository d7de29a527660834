SELECT campaign_id, gmv_total, units_sold, discount_spend, unique_users, total_orders, cac, product_roi FROM impact
