SELECT campaign_id, growth_spend, maker_spend FROM funding_split
