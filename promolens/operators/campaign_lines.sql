SELECT campaign_id, campaign_date, order_id, sku, product_ref, warehouse_id, gmv, units, discount,
    product_name, brand, category, user_id
FROM cl
