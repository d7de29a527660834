SELECT d.campaign_id, CAST(coalesce(r.ret_30, 0) AS BIGINT) AS retained_new,
    CASE WHEN coalesce(r.ret_30, 0) > 0 THEN CAST(i.discount_spend AS DOUBLE) / r.ret_30 ELSE 0.0 END AS retained_cac
FROM due d
JOIN impact i ON i.campaign_id = d.campaign_id
LEFT JOIN retention r ON r.campaign_id = d.campaign_id AND r.segment = 'NEW'
