, value_lines AS (
    SELECT s.campaign_id, s.segment, s.user_id, l.gmv
    FROM segments s
    JOIN hdr h ON h.user_id = s.user_id AND h.in_vertical AND h.order_day BETWEEN s.campaign_date + 1 AND s.campaign_date + 60
    JOIN sales l ON l.order_id = h.order_id
),
sizes AS (
    SELECT s.campaign_id, s.segment, count(DISTINCT s.user_id) AS members, CAST(coalesce(sum(cl.discount), 0) AS DECIMAL(38, 2)) AS discount
    FROM segments s JOIN cl ON cl.campaign_id = s.campaign_id AND cl.user_id = s.user_id
    GROUP BY ALL
),
spent AS (
    SELECT campaign_id, segment, count(DISTINCT user_id) AS spenders, sum(gmv) AS gmv FROM value_lines GROUP BY ALL
)
SELECT z.campaign_id, z.segment, z.members, coalesce(v.spenders, 0) AS spenders, CAST(coalesce(v.gmv, 0) AS DECIMAL(38, 2)) AS gmv_60d,
    CAST(coalesce(v.gmv, 0) AS DOUBLE) / z.members AS avg_ltv_60d, z.discount,
    CASE WHEN z.discount > 0 THEN CAST(coalesce(v.gmv, 0) AS DOUBLE) / CAST(z.discount AS DOUBLE) ELSE 0.0 END AS payback
FROM sizes z LEFT JOIN spent v ON v.campaign_id = z.campaign_id AND v.segment = z.segment
