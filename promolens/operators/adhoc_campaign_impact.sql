SELECT 'adhoc_' || strftime(d.campaign_date, '%Y-%m-%d') AS campaign_id,
    s.* EXCLUDE (campaign_id)
FROM impact_section s
JOIN (SELECT campaign_id, campaign_date FROM due ORDER BY campaign_date DESC, campaign_id LIMIT 1) d
    ON d.campaign_id = s.campaign_id
