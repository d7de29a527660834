SELECT d.campaign_id,
    CASE WHEN d.budget_growth > 0 THEN 100.0 * CAST(f.growth_spend AS DOUBLE) / d.budget_growth ELSE 0.0 END AS growth_budget_pct,
    CASE WHEN d.budget_maker > 0 THEN 100.0 * CAST(f.maker_spend AS DOUBLE) / d.budget_maker ELSE 0.0 END AS maker_budget_pct,
    CASE WHEN i.discount_spend > 0 THEN 100.0 * CAST(f.growth_spend AS DOUBLE) / CAST(i.discount_spend AS DOUBLE) ELSE 0.0 END
        AS growth_share_pct,
    CASE WHEN i.discount_spend > 0 THEN 100.0 * CAST(f.maker_spend AS DOUBLE) / CAST(i.discount_spend AS DOUBLE) ELSE 0.0 END
        AS maker_share_pct
FROM due d JOIN funding_split f ON f.campaign_id = d.campaign_id JOIN impact i ON i.campaign_id = d.campaign_id
