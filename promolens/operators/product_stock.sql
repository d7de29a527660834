, ps AS (
    SELECT campaign_id, sku, sum(opening) AS opening, sum(closing) AS closing,
        count(*) FILTER (WHERE opening > 0) AS warehouses_with_stock
    FROM pos_city GROUP BY campaign_id, sku
),
pj AS (
    SELECT p.campaign_id, p.sku, p.units,
        CAST(coalesce(s.opening, 0) AS BIGINT) AS opening,
        CAST(coalesce(s.closing, 0) AS BIGINT) AS closing,
        CAST(coalesce(s.warehouses_with_stock, 0) AS BIGINT) AS warehouses_with_stock
    FROM product_performance p LEFT JOIN ps s ON s.campaign_id = p.campaign_id AND s.sku = p.sku
),
pt AS (
    SELECT *, CASE WHEN opening > 0 THEN 100.0 * units / opening WHEN units > 0 THEN 100.0 ELSE 0.0 END AS sell_through_pct
    FROM pj
)
SELECT *, CASE WHEN sell_through_pct > 80 THEN 'stockout_risk' WHEN sell_through_pct <= 40 THEN 'surplus'
    ELSE 'balanced' END AS band
FROM pt
