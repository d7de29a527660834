SELECT campaign_id, user_id, first_order_date, last_order_date, segment FROM segments
