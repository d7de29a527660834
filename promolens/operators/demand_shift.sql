SELECT * FROM demand_shift
