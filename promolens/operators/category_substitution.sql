, camp_categories AS (
    SELECT DISTINCT campaign_id, campaign_date, category FROM cl WHERE category IS NOT NULL
),
sibling_days AS (
    SELECT c.campaign_id, s.order_date - c.campaign_date AS off, sum(coalesce(s.gmv, 0)) AS gmv
    FROM camp_categories c
    JOIN sales s ON s.category = c.category AND s.order_date BETWEEN c.campaign_date - 28 AND c.campaign_date
    WHERE (s.order_date = c.campaign_date OR s.order_date <= c.campaign_date - 8)
        AND NOT EXISTS (SELECT 1 FROM due_skus d WHERE d.campaign_id = c.campaign_id AND d.sku = s.sku)
    GROUP BY ALL
),
sibling_sums AS (
    SELECT d.campaign_id,
        (SELECT count(*) FROM camp_categories c WHERE c.campaign_id = d.campaign_id) AS categories,
        coalesce(avg(CAST(s.gmv AS DOUBLE)) FILTER (WHERE s.off < 0), 0.0) AS baseline,
        coalesce(sum(s.gmv) FILTER (WHERE s.off = 0), 0) AS event
    FROM due d LEFT JOIN sibling_days s ON s.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
sibling_change AS (
    SELECT *, CAST(event AS DOUBLE) - baseline AS change,
        CASE WHEN baseline > 0 THEN 100.0 * (CAST(event AS DOUBLE) - baseline) / baseline ELSE 0.0 END AS change_pct
    FROM sibling_sums
)
SELECT s.campaign_id, s.categories, s.baseline, s.event, s.change, s.change_pct, c.incremental_gmv + s.change,
    s.change_pct < -5
FROM sibling_change s JOIN cannibalization c ON c.campaign_id = s.campaign_id
