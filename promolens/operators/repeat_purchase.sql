, rp_lines AS (
    SELECT ds.campaign_id, s.order_id, h.user_id, s.gmv, s.discount
    FROM sales s
    JOIN due_skus ds ON s.sku = ds.sku AND s.order_date BETWEEN ds.campaign_date + 1 AND ds.campaign_date + 60
    JOIN hdr h ON h.order_id = s.order_id AND h.order_day BETWEEN ds.campaign_date + 1 AND ds.campaign_date + 60
    JOIN buyers b ON b.campaign_id = ds.campaign_id AND b.user_id = h.user_id
),
rp AS (
    SELECT d.campaign_id,
        (SELECT count(*) FROM buyers b WHERE b.campaign_id = d.campaign_id) AS buyers,
        count(DISTINCT r.user_id) AS repeat_buyers,
        count(DISTINCT r.order_id) AS repeat_orders,
        CAST(coalesce(sum(r.gmv), 0) AS DECIMAL(38, 2)) AS repeat_gmv,
        count(DISTINCT r.order_id) FILTER (WHERE r.discount <= 0) AS full_price_orders,
        count(DISTINCT r.order_id) FILTER (WHERE r.discount > 0) AS discounted_orders,
        CAST(coalesce(sum(r.gmv) FILTER (WHERE r.discount <= 0), 0) AS DECIMAL(38, 2)) AS full_price_gmv,
        CAST(coalesce(sum(r.gmv) FILTER (WHERE r.discount > 0), 0) AS DECIMAL(38, 2)) AS discounted_gmv
    FROM due d LEFT JOIN rp_lines r ON r.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
)
SELECT campaign_id, CAST(buyers AS BIGINT) AS buyers, CAST(repeat_buyers AS BIGINT) AS repeat_buyers,
    CASE WHEN buyers > 0 THEN 100.0 * repeat_buyers / buyers ELSE 0.0 END AS repeat_rate,
    CAST(repeat_orders AS BIGINT) AS repeat_orders, repeat_gmv,
    CAST(full_price_orders AS BIGINT) AS full_price_orders, CAST(discounted_orders AS BIGINT) AS discounted_orders,
    full_price_gmv, discounted_gmv,
    CASE WHEN repeat_orders > 0 THEN 100.0 * full_price_orders / repeat_orders ELSE 0.0 END AS full_price_pct
FROM rp
