, known_orders AS (
    SELECT DISTINCT order_id, user_id, order_day FROM hdr WHERE user_id IS NOT NULL
),
members AS (
    SELECT campaign_id, user_id, 'buyer' AS cohort FROM buyers
    UNION ALL
    SELECT DISTINCT d.campaign_id, o.user_id, 'control'
    FROM due d JOIN known_orders o ON o.order_day BETWEEN d.campaign_date - 7 AND d.campaign_date - 1
    ANTI JOIN buyers b ON b.campaign_id = d.campaign_id AND b.user_id = o.user_id
),
counts AS (
    SELECT m.campaign_id, m.cohort, m.user_id,
        count(*) FILTER (WHERE o.order_day BETWEEN d.campaign_date - 7 AND d.campaign_date - 1) AS b,
        count(*) FILTER (WHERE o.order_day BETWEEN d.campaign_date + 1 AND d.campaign_date + 7) AS a
    FROM members m JOIN due d ON d.campaign_id = m.campaign_id
    LEFT JOIN known_orders o ON o.user_id = m.user_id
    GROUP BY ALL
),
totals AS (
    SELECT campaign_id, cohort, count(*) AS size, sum(b) AS b, sum(a) AS a FROM counts GROUP BY ALL
),
errors AS (
    SELECT t.campaign_id, t.cohort, any_value(t.size) AS size,
        any_value(CASE WHEN t.b > 0 THEN 100.0 * (t.a - t.b) / t.b ELSE 0.0 END) AS change,
        any_value(CASE WHEN t.b > 0 THEN 100.0 / t.b END) * sqrt(sum(pow(c.a - CASE WHEN t.b > 0 THEN t.a / t.b END * c.b, 2))) AS se
    FROM totals t JOIN counts c ON c.campaign_id = t.campaign_id AND c.cohort = t.cohort
    GROUP BY ALL
),
gaps AS (
    SELECT d.campaign_id, coalesce(b.size, 0) AS buyers,
        coalesce(b.change, 0.0) - coalesce(c.change, 0.0) AS gap, sqrt(b.se * b.se + c.se * c.se) AS se
    FROM due d
    LEFT JOIN errors b ON b.campaign_id = d.campaign_id AND b.cohort = 'buyer'
    LEFT JOIN errors c ON c.campaign_id = d.campaign_id AND c.cohort = 'control'
)
SELECT campaign_id, buyers, gap, se, gap - 1.96 * se, gap + 1.96 * se,
    CASE WHEN buyers < 30 OR se IS NULL THEN 'unclear'
        WHEN gap + 1.96 * se < -10 THEN 'stockpiling'
        WHEN gap - 1.96 * se >= -10 THEN 'no_stockpiling'
        ELSE 'unclear' END
FROM gaps
