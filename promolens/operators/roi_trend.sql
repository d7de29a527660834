, rt AS (
    SELECT roi, row_number() OVER (ORDER BY campaign_date, campaign_id) AS a,
        row_number() OVER (ORDER BY campaign_date DESC, campaign_id DESC) AS d
    FROM scorecard WHERE roi > 0
)
SELECT CAST(count(*) AS BIGINT) AS campaigns_with_roi,
    coalesce(avg(roi) FILTER (WHERE a <= 10), 0.0) AS early_avg_roi,
    coalesce(avg(roi) FILTER (WHERE d <= 10), 0.0) AS recent_avg_roi,
    coalesce(avg(roi) FILTER (WHERE d <= 10), 0.0) - coalesce(avg(roi) FILTER (WHERE a <= 10), 0.0) AS roi_trend
FROM rt
