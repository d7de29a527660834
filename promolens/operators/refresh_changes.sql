, stored AS (
    SELECT campaign_id, max(stored_at) AS stored_at FROM stored_sections WHERE section = 'impact' AND has_data GROUP BY campaign_id
),
known AS (
    SELECT d.campaign_id, d.campaign_date, 'then' AS at, CAST(s.stored_at AS DATE) AS until FROM due d JOIN stored s ON s.campaign_id = d.campaign_id
    UNION ALL
    SELECT d.campaign_id, d.campaign_date, 'now', DATE '9999-01-01' FROM due d JOIN stored s ON s.campaign_id = d.campaign_id
),
old_days AS (
    SELECT k.campaign_id, k.at, s.order_date - k.campaign_date AS i, sum(s.units) AS units
    FROM known k JOIN due_skus ds ON ds.campaign_id = k.campaign_id
    JOIN sales s ON s.sku = ds.sku AND s.order_date BETWEEN k.campaign_date - 30 AND k.campaign_date + 30 AND s.order_date < k.until
    GROUP BY ALL
),
old_sums AS (
    SELECT k.campaign_id, k.at, coalesce(sum(o.units), 0) AS units, coalesce(sum(o.units) FILTER (WHERE i < 0), 0) AS pre_units,
        coalesce(nullif(count(o.i) FILTER (WHERE i < 0), 0), 30) AS pre_days,
        coalesce(nullif(count(o.i) FILTER (WHERE i > 0), 0), 30) AS post_days
    FROM known k LEFT JOIN old_days o ON o.campaign_id = k.campaign_id AND o.at = k.at
    GROUP BY ALL
),
old_shift AS (
    SELECT *, floor((2.0 * pre_units * (pre_days + 1 + post_days) + pre_days) / (2.0 * pre_days)) AS expected FROM old_sums
),
old_buyers AS (
    SELECT k.campaign_id, k.campaign_date, k.at, k.until, b.user_id
    FROM known k JOIN buyers b ON b.campaign_id = k.campaign_id AND b.campaign_date < k.until
),
old_repeats AS (
    SELECT b.campaign_id, b.at, sum(s.gmv) AS gmv
    FROM old_buyers b
    JOIN hdr h ON h.user_id = b.user_id AND h.order_day BETWEEN b.campaign_date + 1 AND b.campaign_date + 60 AND h.order_ts < b.until
    JOIN sales s ON s.order_id = h.order_id AND s.order_date BETWEEN b.campaign_date + 1 AND b.campaign_date + 60 AND s.order_date < b.until
    JOIN due_skus ds ON ds.campaign_id = b.campaign_id AND ds.sku = s.sku
    GROUP BY ALL
),
old_returns AS (
    SELECT b.campaign_id, b.at, count(DISTINCT b.user_id) AS n
    FROM old_buyers b
    JOIN hdr h ON h.user_id = b.user_id AND h.in_vertical AND h.order_day BETWEEN b.campaign_date + 1 AND b.campaign_date + 60
        AND h.order_ts < b.until
    GROUP BY ALL
),
old_results AS (
    SELECT s.campaign_id, s.at, CAST(s.units - s.expected AS BIGINT) AS net_units,
        CASE WHEN s.units - s.expected > 0.05 * s.expected THEN 'GENERATION'
             WHEN s.units - s.expected < -0.05 * s.expected THEN 'DESTRUCTION' ELSE 'NEUTRAL' END AS verdict,
        CAST(coalesce(r.gmv, 0) AS DECIMAL(38, 2)) AS repeat_gmv, CAST(coalesce(n.n, 0) AS BIGINT) AS returned
    FROM old_shift s
    LEFT JOIN old_repeats r ON r.campaign_id = s.campaign_id AND r.at = s.at
    LEFT JOIN old_returns n ON n.campaign_id = s.campaign_id AND n.at = s.at
),
both_results AS (
    SELECT a.campaign_id, CASE WHEN DATE '2026-10-15' - d.campaign_date > 90 THEN 'FROZEN' ELSE 'UPDATE' END AS action, s.stored_at,
        a.verdict AS verdict_then, b.verdict AS verdict_now, a.net_units AS net_units_then, b.net_units AS net_units_now,
        a.repeat_gmv AS repeat_gmv_then, b.repeat_gmv AS repeat_gmv_now, a.returned AS returned_60_then, b.returned AS returned_60_now
    FROM old_results a JOIN old_results b ON b.campaign_id = a.campaign_id AND b.at = 'now'
    JOIN due d ON d.campaign_id = a.campaign_id JOIN stored s ON s.campaign_id = a.campaign_id
    WHERE a.at = 'then'
)
SELECT *, action = 'FROZEN' AND (verdict_then, net_units_then, repeat_gmv_then, returned_60_then)
    <> (verdict_now, net_units_now, repeat_gmv_now, returned_60_now) AS is_outdated
FROM both_results
