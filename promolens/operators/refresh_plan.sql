SELECT d.campaign_id, d.campaign_date, CAST(DATE '2026-10-15' - d.campaign_date AS INTEGER) AS age_days,
    s.campaign_id IS NOT NULL AS has_stored,
    CASE WHEN s.campaign_id IS NOT NULL AND DATE '2026-10-15' - d.campaign_date > 90 THEN 'FROZEN'
         WHEN s.campaign_id IS NOT NULL THEN 'UPDATE' ELSE 'NEW' END AS action
FROM due d
LEFT JOIN (SELECT DISTINCT campaign_id FROM stored_sections WHERE section = 'impact' AND has_data) s
    ON s.campaign_id = d.campaign_id
