, cs_city AS (
    SELECT p.campaign_id, a.city, CAST(count(DISTINCT p.warehouse_id) AS BIGINT) AS warehouses,
        CAST(sum(p.opening) AS BIGINT) AS stock_before, CAST(sum(p.closing) AS BIGINT) AS stock_after,
        CAST(sum(p.next_day) AS BIGINT) AS stock_day_after
    FROM pos_city p JOIN aw_city a ON a.campaign_id = p.campaign_id AND a.warehouse_id = p.warehouse_id
    GROUP BY p.campaign_id, a.city
),
cs_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY stock_before DESC, city) AS rank,
        100.0 * (stock_after - stock_before) / stock_before AS change_pct
    FROM cs_city WHERE stock_before > 0
)
SELECT campaign_id, CAST(rank AS INTEGER) AS rank, city, warehouses, stock_before, stock_after, stock_day_after, change_pct,
    CASE WHEN change_pct < -20 THEN 'critical' WHEN change_pct < 0 THEN 'declining' ELSE 'stable' END AS band
FROM cs_ranked WHERE rank <= 10
