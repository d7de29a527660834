, member_returns AS (
    SELECT s.campaign_id, s.campaign_date, s.segment, s.user_id,
        min(u.order_day) AS first_ret, count(DISTINCT u.order_id) AS n
    FROM segments s
    LEFT JOIN ud u ON u.user_id = s.user_id AND u.in_vertical
        AND u.order_ts > CAST(s.campaign_date AS TIMESTAMP)
        AND u.order_ts < CAST(s.campaign_date + 61 AS TIMESTAMP)
    GROUP BY ALL
),
returned AS (
    SELECT campaign_id, segment, count(*) AS cohort_size, sum(n) AS n,
        count(*) FILTER (WHERE first_ret <= campaign_date + 15) AS ret_15,
        count(*) FILTER (WHERE first_ret <= campaign_date + 30) AS ret_30,
        count(*) FILTER (WHERE first_ret <= campaign_date + 45) AS ret_45,
        count(*) FILTER (WHERE first_ret <= campaign_date + 60) AS ret_60
    FROM member_returns
    GROUP BY campaign_id, segment
)
SELECT campaign_id, segment, cohort_size, ret_15, ret_30, ret_45, ret_60,
    100.0 * ret_15 / cohort_size AS ret_15_pct, 100.0 * ret_30 / cohort_size AS ret_30_pct,
    100.0 * ret_45 / cohort_size AS ret_45_pct, 100.0 * ret_60 / cohort_size AS ret_60_pct,
    floor((20.0 * n + cohort_size) / (2.0 * cohort_size)) / 10.0 AS avg_orders_60d
FROM returned
