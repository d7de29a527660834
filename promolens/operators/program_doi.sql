, pm AS (
    SELECT * FROM days_of_inventory
    WHERE doi_pre IS NOT NULL AND doi_post IS NOT NULL AND doi_pre <> 0 AND doi_post <> 0
)
SELECT CAST(count(*) AS BIGINT) AS campaigns_measured, coalesce(avg(doi_pre), 0.0) AS avg_doi_pre,
    coalesce(avg(doi_post), 0.0) AS avg_doi_post, coalesce(avg(doi_post), 0.0) - coalesce(avg(doi_pre), 0.0) AS doi_delta,
    CAST(count(*) FILTER (WHERE doi_post < 14) AS BIGINT) AS campaigns_at_risk
FROM pm
