SELECT d.campaign_id,
    CAST(coalesce(sum(r.cohort_size), 0) AS BIGINT) AS total_cohort,
    CAST(coalesce(sum(r.cohort_size) FILTER (WHERE r.segment = 'NEW'), 0) AS BIGINT) AS new_count,
    CASE WHEN coalesce(sum(r.cohort_size), 0) > 0
        THEN 100.0 * coalesce(sum(r.cohort_size) FILTER (WHERE r.segment = 'EXISTING'), 0) / sum(r.cohort_size)
        ELSE 0.0 END AS existing_pct,
    coalesce(max(r.ret_30_pct) FILTER (WHERE r.segment = 'NEW'), 0.0) - 20 AS quality_gap,
    CAST(DATE '2026-10-15' - d.campaign_date AS INTEGER) AS days_since,
    DATE '2026-10-15' - d.campaign_date >= 15 AS mature_15,
    DATE '2026-10-15' - d.campaign_date >= 30 AS mature_30,
    DATE '2026-10-15' - d.campaign_date >= 45 AS mature_45,
    DATE '2026-10-15' - d.campaign_date >= 60 AS mature_60
FROM due d LEFT JOIN retention r ON r.campaign_id = d.campaign_id
GROUP BY d.campaign_id, d.campaign_date
