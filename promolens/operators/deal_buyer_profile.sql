, first_last AS (
    SELECT user_id, count(DISTINCT campaign_id) AS campaigns, min(campaign_date) AS first_date,
        max(campaign_date) AS last_date
    FROM cl WHERE user_id IS NOT NULL
    GROUP BY user_id
),
deal_sales AS (
    SELECT h.user_id, sum(coalesce(s.gmv, 0)) AS gmv, sum(s.discount) AS discount
    FROM sales s
    JOIN (SELECT DISTINCT order_id, user_id, order_day FROM hdr) h
        ON h.order_id = s.order_id AND h.order_day = s.order_date
    WHERE EXISTS (SELECT 1 FROM due_skus d WHERE d.sku = s.sku AND d.campaign_date = s.order_date)
    GROUP BY h.user_id
)
SELECT f.user_id, f.campaigns, f.first_date, f.last_date,
    (SELECT min(s.segment) FROM segments s WHERE s.user_id = f.user_id AND s.campaign_date = f.first_date),
    d.gmv, d.discount, count(DISTINCT u.order_id), count(DISTINCT u.order_id) = 0
FROM first_last f
JOIN deal_sales d ON d.user_id = f.user_id
LEFT JOIN ud u ON u.user_id = f.user_id AND u.in_vertical AND u.order_day > f.first_date
    AND u.order_id NOT IN (SELECT order_id FROM cl)
GROUP BY ALL
