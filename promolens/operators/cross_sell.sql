, cs_orders AS (
    SELECT DISTINCT campaign_id, campaign_date, order_id, user_id FROM cl WHERE user_id IS NOT NULL
),
cs_spend AS (
    SELECT o.campaign_id, o.campaign_date, o.user_id, b.category, sum(b.gmv) AS gmv
    FROM cs_orders o JOIN basket b ON b.campaign_id = o.campaign_id AND b.order_id = o.order_id
    WHERE b.is_companion AND b.category IS NOT NULL
    GROUP BY o.campaign_id, o.campaign_date, o.user_id, b.category
),
cs_history AS (
    SELECT DISTINCT h.user_id, l.category, l.order_date, h.order_day
    FROM order_lines l JOIN hdr h ON h.order_id = l.order_id
    WHERE l.country = 'MX' AND l.category IS NOT NULL
),
cs_flag AS (
    SELECT s.*, EXISTS (
        SELECT 1 FROM cs_history x
        WHERE x.user_id = s.user_id AND x.category = s.category
          AND x.order_date BETWEEN s.campaign_date - 60 AND s.campaign_date - 1
          AND x.order_day BETWEEN s.campaign_date - 60 AND s.campaign_date - 1
    ) AS habitual
    FROM cs_spend s
),
cs AS (
    SELECT d.campaign_id,
        (SELECT count(DISTINCT user_id) FROM cs_orders o WHERE o.campaign_id = d.campaign_id) AS buyers,
        count(DISTINCT f.user_id) AS buyers_with_companion,
        CAST(coalesce(sum(f.gmv), 0) AS DECIMAL(38, 2)) AS companion_gmv,
        CAST(coalesce(sum(f.gmv) FILTER (WHERE f.habitual), 0) AS DECIMAL(38, 2)) AS habitual_gmv,
        CAST(coalesce(sum(f.gmv) FILTER (WHERE NOT f.habitual), 0) AS DECIMAL(38, 2)) AS new_category_gmv,
        count(DISTINCT f.category) AS categories,
        count(DISTINCT f.category) FILTER (WHERE NOT f.habitual) AS new_categories
    FROM due d LEFT JOIN cs_flag f ON f.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
)
SELECT campaign_id, CAST(buyers AS BIGINT) AS buyers, CAST(buyers_with_companion AS BIGINT) AS buyers_with_companion,
    CASE WHEN buyers > 0 THEN 100.0 * buyers_with_companion / buyers ELSE 0.0 END AS penetration_pct,
    companion_gmv, habitual_gmv, new_category_gmv,
    CASE WHEN companion_gmv > 0 THEN 100.0 * CAST(new_category_gmv AS DOUBLE) / CAST(companion_gmv AS DOUBLE) ELSE 0.0 END
        AS new_category_pct,
    CASE WHEN companion_gmv > 0 THEN 100.0 * CAST(habitual_gmv AS DOUBLE) / CAST(companion_gmv AS DOUBLE) ELSE 0.0 END
        AS habitual_pct,
    CAST(categories AS BIGINT) AS categories, CAST(new_categories AS BIGINT) AS new_categories
FROM cs
