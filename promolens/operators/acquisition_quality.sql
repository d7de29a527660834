, visits AS (
    SELECT DISTINCT user_id, order_day FROM hdr WHERE in_vertical AND user_id IS NOT NULL
),
newcomers AS (
    SELECT v.user_id, v.order_day,
        EXISTS (SELECT 1 FROM visits r WHERE r.user_id = v.user_id AND r.order_day BETWEEN v.order_day + 1 AND v.order_day + 30) AS returned
    FROM visits v
    WHERE NOT EXISTS (SELECT 1 FROM visits p WHERE p.user_id = v.user_id AND p.order_day BETWEEN v.order_day - 120 AND v.order_day - 1)
        AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.user_id = v.user_id AND b.campaign_date = v.order_day)
),
ordinary AS (
    SELECT d.campaign_id, count(DISTINCT n.user_id) AS n, count(DISTINCT n.user_id) FILTER (WHERE n.returned) AS returned
    FROM due d LEFT JOIN newcomers n ON n.order_day BETWEEN d.campaign_date - 28 AND d.campaign_date - 8
    GROUP BY d.campaign_id
)
SELECT d.campaign_id, coalesce(r.cohort_size, 0) AS campaign_new, r.ret_30_pct AS campaign_ret_30_pct, o.n AS ordinary_new,
    100.0 * o.returned / nullif(o.n, 0) AS ordinary_ret_30_pct, r.ret_30_pct - 100.0 * o.returned / nullif(o.n, 0) AS quality_gap,
    d.campaign_date <= DATE '2026-10-15' - 30 AS is_mature
FROM due d JOIN ordinary o ON o.campaign_id = d.campaign_id
LEFT JOIN retention r ON r.campaign_id = d.campaign_id AND r.segment = 'NEW'
