SELECT campaign_id, new_to_product, occasional, frequent,
    CASE WHEN total > 0 THEN 100.0 * new_to_product / total ELSE 0.0 END AS pct_new_to_product,
    CASE WHEN total > 0 THEN 100.0 * occasional / total ELSE 0.0 END AS pct_occasional,
    CASE WHEN total > 0 THEN 100.0 * frequent / total ELSE 0.0 END AS pct_frequent
FROM affinity
