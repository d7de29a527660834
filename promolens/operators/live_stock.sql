SELECT d.campaign_id,
    CAST(coalesce(sum(coalesce(l.stock, 0) - coalesce(l.reserved, 0)), 0) AS BIGINT) AS live_stock,
    CAST(count(l.lot_id) AS BIGINT) AS lots
FROM due d
LEFT JOIN due_skus ds ON ds.campaign_id = d.campaign_id
LEFT JOIN inventory_lots l ON l.sku = ds.sku AND NOT coalesce(l.is_deleted, false)
    AND (l.expires_at IS NULL OR l.expires_at > TIMESTAMP '2026-10-15 00:00:00')
GROUP BY d.campaign_id
