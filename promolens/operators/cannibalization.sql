SELECT campaign_id, baseline_gmv, baseline_units, event_gmv, incremental_gmv, multiplier, post_avg_gmv,
    post_change_pct, post_change_pct < -5 AS is_cannibalizing
FROM cannibalization
