, pd_long AS (
    SELECT 'platform' AS source, sum(platform) AS total FROM discount_breakdown
    UNION ALL SELECT 'makers', sum(makers) FROM discount_breakdown
    UNION ALL SELECT 'commercial', sum(commercial) FROM discount_breakdown
    UNION ALL SELECT 'partners', sum(partners) FROM discount_breakdown
    UNION ALL SELECT 'shrinkage', sum(shrinkage) FROM discount_breakdown
    UNION ALL SELECT 'blackbox', sum(blackbox) FROM discount_breakdown
    UNION ALL SELECT 'monetization', sum(monetization) FROM discount_breakdown
),
pd_all AS (SELECT sum(total) AS all_discount FROM pd_long)
SELECT source, CAST(row_number() OVER (ORDER BY total DESC, source) AS INTEGER) AS rank,
    CAST(total AS DECIMAL(38, 2)) AS total,
    CASE WHEN all_discount > 0 THEN 100.0 * CAST(total AS DOUBLE) / CAST(all_discount AS DOUBLE) ELSE 0.0 END AS share_pct
FROM pd_long, pd_all WHERE total > 0
