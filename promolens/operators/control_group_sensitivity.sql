, known_orders AS (
    SELECT DISTINCT order_id, user_id, order_day FROM hdr WHERE user_id IS NOT NULL
),
groups AS (
    SELECT campaign_id, user_id, 'buyer' AS cohort FROM buyers
    UNION ALL
    SELECT DISTINCT d.campaign_id, o.user_id, 'active'
    FROM due d JOIN known_orders o ON o.order_day BETWEEN d.campaign_date - 7 AND d.campaign_date - 1
    ANTI JOIN buyers b ON b.campaign_id = d.campaign_id AND b.user_id = o.user_id
    UNION ALL
    SELECT DISTINCT d.campaign_id, o.user_id, 'open'
    FROM due d JOIN known_orders o ON o.order_day < d.campaign_date
    ANTI JOIN buyers b ON b.campaign_id = d.campaign_id AND b.user_id = o.user_id
),
sizes AS (
    SELECT campaign_id, cohort, count(*) AS size FROM groups GROUP BY ALL
),
around AS (
    SELECT g.campaign_id, g.cohort,
        count(*) FILTER (WHERE o.order_day BETWEEN d.campaign_date - 7 AND d.campaign_date - 1) AS before,
        count(*) FILTER (WHERE o.order_day BETWEEN d.campaign_date + 1 AND d.campaign_date + 7) AS after
    FROM groups g JOIN due d ON d.campaign_id = g.campaign_id
    JOIN known_orders o ON o.user_id = g.user_id
    GROUP BY ALL
),
changes AS (
    SELECT s.campaign_id, s.cohort, s.size,
        CASE WHEN a.before > 0 THEN 100.0 * (a.after - a.before) / a.before ELSE 0.0 END AS change
    FROM sizes s JOIN around a ON a.campaign_id = s.campaign_id AND a.cohort = s.cohort
),
side_by_side AS (
    SELECT d.campaign_id,
        coalesce(b.size, 0) AS buyers, coalesce(a.size, 0) AS active_size, coalesce(o.size, 0) AS open_size,
        coalesce(b.change, 0.0) AS bc, coalesce(a.change, 0.0) AS ac, coalesce(o.change, 0.0) AS oc
    FROM due d
    LEFT JOIN changes b ON b.campaign_id = d.campaign_id AND b.cohort = 'buyer'
    LEFT JOIN changes a ON a.campaign_id = d.campaign_id AND a.cohort = 'active'
    LEFT JOIN changes o ON o.campaign_id = d.campaign_id AND o.cohort = 'open'
)
SELECT campaign_id, buyers, active_size, open_size, bc, ac, oc, bc - ac, bc - oc, oc - ac, bc - ac < -10, bc - oc < -10
FROM side_by_side
