SELECT campaign_id, active_warehouses, stocked_warehouses, unstocked_warehouses, stocked_capacity,
    unstocked_capacity, campaign_orders, campaign_gmv, conversion_pct, lost_gmv
FROM lost_sales
