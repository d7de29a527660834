, ni_sums AS (
    SELECT d.campaign_id,
        count(t.day_index) FILTER (WHERE t.day_index BETWEEN -14 AND -2) AS bd,
        count(t.day_index) FILTER (WHERE t.day_index BETWEEN 1 AND 7) AS pd,
        coalesce(sum(t.gmv) FILTER (WHERE t.day_index BETWEEN -14 AND -2), 0) AS bg,
        coalesce(sum(t.units) FILTER (WHERE t.day_index BETWEEN -14 AND -2), 0) AS bu,
        coalesce(sum(t.gmv) FILTER (WHERE t.day_index = 0), 0) AS eg,
        coalesce(sum(t.units) FILTER (WHERE t.day_index = 0), 0) AS eu,
        coalesce(sum(t.gmv) FILTER (WHERE t.day_index BETWEEN 1 AND 7), 0) AS pg,
        coalesce(sum(t.units) FILTER (WHERE t.day_index BETWEEN 1 AND 7), 0) AS pu
    FROM due d LEFT JOIN timeline t ON t.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
ni_avg AS (
    SELECT n.*, b.total AS disc,
        CASE WHEN bd > 0 THEN CAST(bg AS DOUBLE) / bd ELSE 0.0 END AS base_avg,
        CASE WHEN pd > 0 THEN CAST(pg AS DOUBLE) / pd ELSE 0.0 END AS post_avg,
        CASE WHEN pd > 0 THEN pd ELSE 7 END AS pn,
        CASE WHEN bd > 0 THEN bd ELSE 13 END AS bn
    FROM ni_sums n JOIN discount_breakdown b ON b.campaign_id = n.campaign_id
),
ni_exp AS (
    SELECT *,
        greatest((base_avg - post_avg) * pn, 0.0) AS post_dip,
        CAST(floor((2.0 * bu * (bn + 1 + pn) + bn) / (2.0 * bn)) AS BIGINT) AS exp_u,
        CAST(floor((2.0 * CAST(bg * 100 AS BIGINT) * (bn + 1 + pn) + 100.0 * bn) / (200.0 * bn)) AS BIGINT) AS exp_g
    FROM ni_avg
),
ni AS (
    SELECT *, CAST(bu + eu + pu - exp_u AS BIGINT) AS net_units,
        CASE WHEN exp_u <> 0 THEN 100.0 * (bu + eu + pu - exp_u) / exp_u ELSE 0.0 END AS net_units_pct
    FROM ni_exp
)
SELECT campaign_id, CAST(eg AS DOUBLE) AS gmv, CAST(disc AS DOUBLE) AS discount,
    CASE WHEN disc > 0 THEN CAST(eg AS DOUBLE) / CAST(disc AS DOUBLE) ELSE 0.0 END AS roi,
    base_avg AS baseline_avg_gmv, post_avg AS post_avg_gmv,
    CAST(eg AS DOUBLE) - base_avg AS incremental_gmv, post_dip,
    CAST(eg AS DOUBLE) - base_avg - post_dip AS net_incremental,
    CAST(eg AS DOUBLE) - base_avg - post_dip > 0 AS is_net_positive,
    CASE WHEN base_avg <> 0 THEN CAST(eg AS DOUBLE) / base_avg ELSE 0.0 END AS multiplier,
    net_units, net_units_pct,
    CAST(bg + eg + pg - exp_g AS DOUBLE) AS net_gmv,
    CASE WHEN net_units_pct > 5 THEN 'GENERATION' WHEN net_units_pct < -5 THEN 'DESTRUCTION' ELSE 'NEUTRAL' END AS verdict
FROM ni
