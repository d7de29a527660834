, sp_orders AS (
    SELECT DISTINCT order_id, user_id, order_day FROM hdr WHERE user_id IS NOT NULL
),
sp_candidates AS (
    SELECT DISTINCT d.campaign_id, o.user_id
    FROM due d JOIN sp_orders o ON o.order_day BETWEEN d.campaign_date - 7 AND d.campaign_date - 1
    WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.campaign_id = d.campaign_id AND b.user_id = o.user_id)
),
sp_control AS (
    SELECT campaign_id, user_id FROM sp_candidates
    QUALIFY row_number() OVER (PARTITION BY campaign_id
        ORDER BY md5(campaign_id || '|' || CAST(user_id AS VARCHAR)), user_id) <= 3000
),
sp_members AS (
    SELECT campaign_id, user_id, 'buyer' AS cohort FROM buyers
    UNION ALL
    SELECT campaign_id, user_id, 'control' FROM sp_control
),
sp_counts AS (
    SELECT m.campaign_id, m.cohort, count(DISTINCT m.user_id) AS size,
        count(DISTINCT o.order_id) FILTER (WHERE o.order_day BETWEEN d.campaign_date - 7 AND d.campaign_date - 1) AS before,
        count(DISTINCT o.order_id) FILTER (WHERE o.order_day BETWEEN d.campaign_date + 1 AND d.campaign_date + 7) AS after
    FROM sp_members m JOIN due d ON d.campaign_id = m.campaign_id
    LEFT JOIN sp_orders o ON o.user_id = m.user_id AND o.order_day BETWEEN d.campaign_date - 7 AND d.campaign_date + 7
    GROUP BY m.campaign_id, m.cohort
),
sp AS (
    SELECT d.campaign_id,
        CAST(coalesce(b.size, 0) AS BIGINT) AS buyers,
        CAST(coalesce(c.size, 0) AS BIGINT) AS control_size,
        CAST(coalesce(b.before, 0) AS BIGINT) AS buyer_before,
        CAST(coalesce(b.after, 0) AS BIGINT) AS buyer_after,
        CAST(coalesce(c.before, 0) AS BIGINT) AS control_before,
        CAST(coalesce(c.after, 0) AS BIGINT) AS control_after
    FROM due d
    LEFT JOIN sp_counts b ON b.campaign_id = d.campaign_id AND b.cohort = 'buyer'
    LEFT JOIN sp_counts c ON c.campaign_id = d.campaign_id AND c.cohort = 'control'
),
sp_pct AS (
    SELECT *,
        CASE WHEN buyer_before > 0 THEN 100.0 * (buyer_after - buyer_before) / buyer_before ELSE 0.0 END AS buyer_change_pct,
        CASE WHEN control_before > 0 THEN 100.0 * (control_after - control_before) / control_before ELSE 0.0 END
            AS control_change_pct
    FROM sp
)
SELECT campaign_id, buyers, control_size, buyer_before, buyer_after, buyer_change_pct, control_before, control_after,
    control_change_pct, buyer_change_pct - control_change_pct AS did_gap,
    buyer_change_pct - control_change_pct < -10 AS is_stockpiling
FROM sp_pct
