, dq AS (
    SELECT campaign_id, multiplier AS x, 100.0 * (post_avg_gmv - baseline_gmv) / baseline_gmv AS y
    FROM scorecard WHERE baseline_gmv > 0
),
dq2 AS (
    SELECT *, CASE WHEN x > 3 AND y >= -10 THEN 'pure_generation' WHEN x > 3 THEN 'mixed' ELSE 'low_impact' END AS quadrant
    FROM dq
)
SELECT campaign_id, x, y, quadrant, CAST(count(*) OVER (PARTITION BY quadrant) AS BIGINT) AS class_count FROM dq2
