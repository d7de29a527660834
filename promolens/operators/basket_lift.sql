SELECT campaign_id, full_basket_gmv, companion_gmv, orders_with_companion, basket_uplift_pct,
    companion_order_pct, basket_roi,
    CASE WHEN product_roi > 0 THEN 100.0 * (basket_roi - product_roi) / product_roi ELSE 0.0 END AS roi_uplift_pct
FROM basket_lift
