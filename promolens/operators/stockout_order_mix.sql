, om_weight AS (
    SELECT d.campaign_id, s.warehouse_id, count(DISTINCT s.order_id) AS w
    FROM due d JOIN sales s ON s.order_date BETWEEN d.campaign_date - 180 AND d.campaign_date - 1
    GROUP BY d.campaign_id, s.warehouse_id
),
om_status AS (
    SELECT campaign_id, warehouse_id, max(CASE WHEN opening > 0 AND closing <= 0 THEN 1 ELSE 0 END) AS affected
    FROM pos_nat WHERE has_opening_row OR has_closing_row
    GROUP BY campaign_id, warehouse_id
),
om AS (
    SELECT d.campaign_id,
        coalesce(sum(w.w), 0) AS total,
        coalesce(sum(w.w) FILTER (WHERE s.affected = 1), 0) AS aff,
        coalesce(sum(w.w) FILTER (WHERE s.affected = 0), 0) AS cov
    FROM due d
    LEFT JOIN om_weight w ON w.campaign_id = d.campaign_id
    LEFT JOIN om_status s ON s.campaign_id = w.campaign_id AND s.warehouse_id = w.warehouse_id
    GROUP BY d.campaign_id
)
SELECT campaign_id,
    CASE WHEN total > 0 THEN floor(10000.0 * aff / total + 0.5) / 100.0 ELSE 0.0 END AS affected_pct,
    CASE WHEN total > 0 THEN floor(10000.0 * cov / total + 0.5) / 100.0 ELSE 0.0 END AS full_coverage_pct
FROM om
