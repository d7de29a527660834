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
, balance AS (
    SELECT r.campaign_id, a.city, r.warehouse_id, greatest(0, r.live_stock)
        - coalesce((SELECT CAST(sum(campaign_orders) AS BIGINT) * r.capacity // nullif(CAST(sum(stocked_capacity) AS BIGINT), 0)
            + CAST(CAST(sum(campaign_orders) AS BIGINT) * r.capacity % nullif(CAST(sum(stocked_capacity) AS BIGINT), 0) > 0 AS INTEGER)
            FROM lost_sales), 0) AS units
    FROM ready r JOIN aw_city a ON a.campaign_id = r.campaign_id AND a.warehouse_id = r.warehouse_id
),
-- One row per unit, so that the nth spare unit meets the nth missing one.
places AS (
    SELECT campaign_id, city, warehouse_id, units > 0 AS is_spare,
        row_number() OVER (PARTITION BY campaign_id, city, units > 0 ORDER BY abs(units) DESC, warehouse_id) AS n
    FROM balance, range(CAST(abs(units) AS BIGINT)) t(i)
)
SELECT s.campaign_id, s.city, s.warehouse_id AS from_warehouse_id, m.warehouse_id AS to_warehouse_id, count(*) AS units
FROM places s JOIN places m ON m.campaign_id = s.campaign_id AND m.city = s.city AND m.n = s.n AND s.is_spare AND NOT m.is_spare
GROUP BY ALL
