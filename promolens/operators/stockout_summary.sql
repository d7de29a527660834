SELECT *, CASE WHEN sell_through_pct > 50 THEN 'high' WHEN sell_through_pct > 25 THEN 'moderate'
    ELSE 'low' END AS band
FROM stockout_summary
