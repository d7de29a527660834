SELECT * FROM discount_breakdown
