, pk AS (
    SELECT count(*) AS campaigns, coalesce(sum(s.gmv), 0.0) AS total_gmv, coalesce(sum(s.discount), 0.0) AS total_discount,
        coalesce(sum(s.net_incremental), 0.0) AS total_net_incremental,
        count(*) FILTER (WHERE s.is_net_positive) AS net_positive_count,
        coalesce(avg(s.multiplier), 0.0) AS avg_multiplier,
        CAST(coalesce(sum(s.net_units), 0) AS BIGINT) AS total_net_units,
        coalesce(sum(s.net_gmv), 0.0) AS total_net_gmv,
        count(*) FILTER (WHERE s.verdict = 'GENERATION') AS generation_count,
        count(*) FILTER (WHERE s.verdict = 'NEUTRAL') AS neutral_count,
        count(*) FILTER (WHERE s.verdict = 'DESTRUCTION') AS destruction_count,
        coalesce(sum(s.post_dip), 0.0) AS total_post_dip,
        coalesce(sum(l.lost_gmv), 0.0) AS total_lost_sales_gmv
    FROM scorecard s LEFT JOIN lost_sales l ON l.campaign_id = s.campaign_id
)
SELECT CAST(campaigns AS BIGINT) AS campaigns, total_gmv, total_discount,
    CASE WHEN total_discount > 0 THEN total_gmv / total_discount ELSE 0.0 END AS avg_roi,
    total_net_incremental, CAST(net_positive_count AS BIGINT) AS net_positive_count,
    CASE WHEN campaigns > 0 THEN 100.0 * net_positive_count / campaigns ELSE 0.0 END AS net_positive_pct,
    avg_multiplier, total_net_units, total_net_gmv,
    CAST(generation_count AS BIGINT) AS generation_count, CAST(neutral_count AS BIGINT) AS neutral_count,
    CAST(destruction_count AS BIGINT) AS destruction_count, total_post_dip,
    CASE WHEN total_gmv > 0 THEN 100.0 * total_post_dip / total_gmv ELSE 0.0 END AS post_dip_pct,
    total_lost_sales_gmv,
    CASE WHEN total_gmv > 0 THEN 100.0 * total_lost_sales_gmv / total_gmv ELSE 0.0 END AS lost_sales_pct,
    total_gmv + total_lost_sales_gmv AS potential_gmv,
    CASE WHEN campaigns > 0 AND 100.0 * net_positive_count / campaigns >= 70 THEN 'good'
         WHEN campaigns > 0 AND 100.0 * net_positive_count / campaigns >= 40 THEN 'mixed' ELSE 'poor' END AS value_verdict
FROM pk
