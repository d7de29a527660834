SELECT * FROM (
    SELECT 'highest5_net_incremental' AS list,
        CAST(row_number() OVER (ORDER BY net_incremental DESC, campaign_id) AS INTEGER) AS rank, campaign_id,
        net_incremental AS value
    FROM scorecard WHERE discount > 0
) WHERE rank <= 5
UNION ALL SELECT * FROM (
    SELECT 'highest15_net_incremental' AS list, CAST(row_number() OVER (ORDER BY net_incremental DESC, campaign_id) AS INTEGER) AS rank,
        campaign_id, net_incremental AS value
    FROM scorecard WHERE discount > 0
) WHERE rank <= 15
UNION ALL SELECT * FROM (
    SELECT 'lowest5_net_incremental' AS list, CAST(row_number() OVER (ORDER BY net_incremental ASC, campaign_id) AS INTEGER) AS rank,
        campaign_id, net_incremental AS value
    FROM scorecard WHERE discount > 0
) WHERE rank <= 5
UNION ALL SELECT * FROM (
    SELECT 'highest20_net_units_pct' AS list, CAST(row_number() OVER (ORDER BY net_units_pct DESC, campaign_id) AS INTEGER) AS rank,
        campaign_id, net_units_pct AS value
    FROM scorecard WHERE discount > 0
) WHERE rank <= 20
UNION ALL SELECT * FROM (
    SELECT 'best3_roi' AS list, CAST(row_number() OVER (ORDER BY roi DESC, campaign_id) AS INTEGER) AS rank, campaign_id, roi AS value
    FROM scorecard
) WHERE rank <= 3
UNION ALL SELECT * FROM (
    SELECT 'worst3_roi' AS list, CAST(row_number() OVER (ORDER BY roi ASC, campaign_id) AS INTEGER) AS rank, campaign_id, roi AS value
    FROM scorecard
) WHERE rank <= 3
