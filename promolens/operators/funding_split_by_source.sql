SELECT campaign_id,
    CAST(platform + shrinkage AS DECIMAL(38, 2)) AS growth_spend,
    CAST(makers + commercial + partners + blackbox + monetization AS DECIMAL(38, 2)) AS maker_spend,
    CAST(platform + shrinkage + makers + commercial + partners + blackbox + monetization AS DECIMAL(38, 2)) AS total
FROM discount_breakdown
