SELECT
    coalesce(avg(s.sell_through_pct) FILTER (WHERE s.sell_through_pct > 0), 0.0) AS avg_sell_through_pct,
    coalesce(avg(c.coverage_pct) FILTER (WHERE c.coverage_pct > 0), 0.0) AS avg_coverage_pct,
    coalesce(avg(CASE WHEN s.stocked_pairs > 0 THEN 100.0 * s.soldout_skus_next_day / s.stocked_pairs ELSE 0.0 END)
        FILTER (WHERE s.stocked_pairs > 0 AND s.soldout_skus_next_day > 0), 0.0) AS avg_soldout_pct,
    CAST(coalesce(sum(f.growth_spend), 0) AS DECIMAL(38, 2)) AS total_growth_spend,
    CAST(coalesce(sum(f.maker_spend), 0) AS DECIMAL(38, 2)) AS total_maker_spend
FROM stockout_summary s
JOIN coverage c ON c.campaign_id = s.campaign_id
JOIN funding_split f ON f.campaign_id = s.campaign_id
