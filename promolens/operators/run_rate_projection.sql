SELECT CAST(count(*) AS BIGINT) AS active_months,
    CASE WHEN count(*) > 0 THEN sum(gmv) / count(*) * 3 ELSE 0.0 END AS projected_gmv,
    CASE WHEN count(*) > 0 THEN sum(discount) / count(*) * 3 ELSE 0.0 END AS projected_discount,
    CASE WHEN count(*) > 0 THEN sum(net_incremental) / count(*) * 3 ELSE 0.0 END AS projected_net_incremental,
    CASE WHEN coalesce(sum(discount), 0) > 0 THEN sum(gmv) / sum(discount) >= 1 ELSE false END AS break_even
FROM monthly
