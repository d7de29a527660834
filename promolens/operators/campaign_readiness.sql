, rates AS (
    SELECT CASE WHEN sum(stocked_capacity) > 0 THEN sum(campaign_orders) / sum(stocked_capacity) ELSE 0.0 END AS conversion,
        CASE WHEN sum(campaign_orders) > 0 THEN CAST(sum(campaign_gmv) AS DOUBLE) / sum(campaign_orders) ELSE 0.0 END
            AS order_value
    FROM lost_sales
),
recent AS (
    SELECT warehouse_id, count(DISTINCT order_id) AS capacity
    FROM sales WHERE order_date BETWEEN DATE '2026-10-15' - 30 AND DATE '2026-10-15' - 1
    GROUP BY warehouse_id
),
ready AS (
    SELECT a.campaign_id, a.warehouse_id, coalesce(r.capacity, 0) AS capacity,
        coalesce((
            SELECT sum(coalesce(l.stock, 0) - coalesce(l.reserved, 0)) FROM inventory_lots l
            WHERE l.warehouse_id = a.warehouse_id AND list_contains(c.skus, l.sku) AND l.is_deleted IS NOT TRUE
                AND (l.expires_at IS NULL OR l.expires_at > CAST(c.campaign_date AS TIMESTAMP))
        ), 0) AS live_stock
    FROM camp c JOIN aw_city a ON a.campaign_id = c.campaign_id
    LEFT JOIN recent r ON r.warehouse_id = a.warehouse_id
    WHERE c.campaign_date > DATE '2026-10-15'
)
SELECT campaign_id, warehouse_id, capacity, live_stock, capacity * conversion AS expected_orders,
    greatest(0.0, capacity * conversion - greatest(0, live_stock)) AS unmet_orders,
    greatest(0.0, capacity * conversion - greatest(0, live_stock)) * order_value AS gmv_at_risk
FROM ready, rates
