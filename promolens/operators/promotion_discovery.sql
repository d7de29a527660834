, sold AS (
    SELECT sku, order_date AS day, coalesce(sum(gmv), 0) AS gmv, sum(units) AS units, sum(discount) AS discount
    FROM sales WHERE order_date <= DATE '2026-10-15' GROUP BY ALL
),
listed AS (
    SELECT DISTINCT sku, campaign_date AS day FROM catalog_ok WHERE campaign_date <= DATE '2026-10-15'
),
sku_day AS (
    SELECT sku, day FROM sold UNION SELECT sku, day FROM listed
),
measured AS (
    SELECT k.sku, k.day, l.sku IS NOT NULL AS is_listed, coalesce(s.gmv, 0) AS gmv, coalesce(s.units, 0) AS units,
        coalesce(s.discount, 0) AS discount, sum(b.gmv) AS base_gmv, count(b.day) AS base_days
    FROM sku_day k
    LEFT JOIN sold s ON s.sku = k.sku AND s.day = k.day
    LEFT JOIN listed l ON l.sku = k.sku AND l.day = k.day
    LEFT JOIN sold b ON b.sku = k.sku AND b.day BETWEEN k.day - 28 AND k.day - 8
    GROUP BY ALL
),
judged AS (
    SELECT *, coalesce(base_gmv > 0 AND gmv * base_days > 3 * base_gmv AND 10 * discount >= gmv, false) AS is_promotion FROM measured
)
SELECT sku, day, CASE WHEN NOT is_listed THEN 'unlisted' WHEN is_promotion THEN 'confirmed' ELSE 'not_visible' END AS status,
    CAST(gmv AS DECIMAL(38, 2)) AS gmv, CAST(units AS BIGINT) AS units, CAST(base_gmv AS DOUBLE) / nullif(base_days, 0) AS baseline_gmv,
    CASE WHEN base_gmv > 0 THEN CAST(gmv AS DOUBLE) * base_days / CAST(base_gmv AS DOUBLE) END AS multiplier,
    CASE WHEN gmv > 0 THEN 100.0 * CAST(discount AS DOUBLE) / CAST(gmv AS DOUBLE) ELSE 0.0 END AS discount_pct
FROM judged WHERE is_promotion OR is_listed
