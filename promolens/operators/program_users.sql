, pu AS (
    SELECT
        CAST(coalesce(sum(cohort_size) FILTER (WHERE segment = 'NEW'), 0) AS BIGINT) AS total_new,
        CAST(coalesce(sum(cohort_size) FILTER (WHERE segment = 'EXISTING'), 0) AS BIGINT) AS total_existing,
        CAST(coalesce(sum(cohort_size) FILTER (WHERE segment = 'REACTIVATED'), 0) AS BIGINT) AS total_reactivated,
        CAST(coalesce(sum(ret_30) FILTER (WHERE segment = 'NEW'), 0) AS BIGINT) AS new_returned_30
    FROM retention
)
SELECT total_new + total_existing + total_reactivated AS total_buyers, total_new, total_existing, total_reactivated,
    CASE WHEN total_new + total_existing + total_reactivated > 0
        THEN 100.0 * total_new / (total_new + total_existing + total_reactivated) ELSE 0.0 END AS pct_new,
    CASE WHEN total_new + total_existing + total_reactivated > 0
        THEN 100.0 * total_existing / (total_new + total_existing + total_reactivated) ELSE 0.0 END AS pct_existing,
    CASE WHEN total_new + total_existing + total_reactivated > 0
        THEN 100.0 * total_reactivated / (total_new + total_existing + total_reactivated) ELSE 0.0 END AS pct_reactivated,
    new_returned_30,
    CASE WHEN total_new > 0 THEN 100.0 * new_returned_30 / total_new ELSE 0.0 END AS new_return_rate_pct,
    CASE WHEN total_new > 0 THEN 100.0 * new_returned_30 / total_new ELSE 0.0 END - 20 AS gap_to_benchmark
FROM pu
