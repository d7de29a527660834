SELECT order_id, sku, product_ref, warehouse_id, order_date, gmv, units, product_name, brand, category,
    discount, discount > 0 AS is_discounted
FROM sales
