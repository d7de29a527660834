SELECT t.campaign_id, 'cannibalization_gmv' AS curve, t.day_index,
    CASE WHEN c.baseline_gmv <> 0 THEN 100.0 * CAST(t.gmv AS DOUBLE) / c.baseline_gmv ELSE 0.0 END AS value
FROM timeline t JOIN cannibalization c ON c.campaign_id = t.campaign_id WHERE t.day_index BETWEEN -28 AND 6
UNION ALL
SELECT t.campaign_id, 'post_demand_gmv', t.day_index,
    CASE WHEN p.baseline_gmv <> 0 THEN 100.0 * CAST(t.gmv AS DOUBLE) / p.baseline_gmv ELSE 0.0 END
FROM timeline t JOIN post_demand p ON p.campaign_id = t.campaign_id WHERE t.day_index BETWEEN -14 AND 14
UNION ALL
SELECT t.campaign_id, 'post_demand_users', t.day_index,
    CASE WHEN p.baseline_users <> 0 THEN 100.0 * CAST(t.users AS DOUBLE) / p.baseline_users ELSE 0.0 END
FROM timeline t JOIN post_demand p ON p.campaign_id = t.campaign_id WHERE t.day_index BETWEEN -14 AND 14
