SELECT campaign_name || '_' || strftime(campaign_date, '%Y-%m-%d') AS campaign_id,
    coalesce(arg_min(budget_maker, line_no) FILTER (WHERE budget_maker <> 0), 0.0) AS budget_maker,
    coalesce(arg_min(budget_growth, line_no) FILTER (WHERE budget_growth <> 0), 0.0) AS budget_growth
FROM catalog_ok
GROUP BY campaign_name, campaign_date
