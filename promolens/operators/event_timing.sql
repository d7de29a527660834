, grid AS (
    SELECT 'weekday' AS dimension, CAST(i AS INTEGER) AS bucket FROM range(1, 8) t(i)
    UNION ALL SELECT 'hour', CAST(i AS INTEGER) FROM range(24) t(i)
),
parts AS (
    SELECT 'weekday' AS dimension, isodow(d.campaign_date) AS bucket, d.campaign_id, cl.gmv
    FROM due d LEFT JOIN cl ON cl.campaign_id = d.campaign_id
    UNION ALL
    SELECT 'hour', hour(h.order_ts), cl.campaign_id, cl.gmv
    FROM cl JOIN hdr h ON h.order_id = cl.order_id AND h.order_day = cl.campaign_date
),
timed AS (
    SELECT g.dimension, g.bucket, count(DISTINCT p.campaign_id) AS campaigns, CAST(coalesce(sum(p.gmv), 0) AS DECIMAL(38, 2)) AS gmv
    FROM grid g LEFT JOIN parts p ON p.dimension = g.dimension AND p.bucket = g.bucket
    GROUP BY ALL
)
SELECT dimension, bucket, campaigns, gmv,
    coalesce(100.0 * CAST(gmv AS DOUBLE) / nullif(CAST(sum(gmv) OVER (PARTITION BY dimension) AS DOUBLE), 0), 0.0) AS share_pct,
    coalesce(CAST(gmv AS DOUBLE) / nullif(campaigns, 0), 0.0) AS avg_gmv,
    CASE WHEN dimension = 'weekday' THEN (
        SELECT avg(c.multiplier) FROM cannibalization c JOIN due d ON d.campaign_id = c.campaign_id
        WHERE c.baseline_gmv > 0 AND isodow(d.campaign_date) = bucket) END AS avg_multiplier
FROM timed
