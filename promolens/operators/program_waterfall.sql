SELECT 1 AS step_no, 'gmv' AS step, coalesce(sum(gmv), 0.0) AS value FROM scorecard
UNION ALL SELECT 2, 'discount', -coalesce(sum(discount), 0.0) FROM scorecard
UNION ALL SELECT 3, 'post_dip', -coalesce(sum(post_dip), 0.0) FROM scorecard
UNION ALL SELECT 4, 'net_value', coalesce(sum(net_incremental), 0.0) FROM scorecard
