SELECT campaign_id, day_index, day, gmv, units, orders, users FROM timeline
