SELECT campaign_id, campaign_name, campaign_date,
    CASE WHEN campaign_date <= DATE '2026-10-15' OR all_executed THEN 'executed' ELSE 'pending' END AS status,
    campaign_date <= DATE '2026-10-15' AS is_due
FROM camp
