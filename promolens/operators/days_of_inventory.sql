SELECT * FROM days_of_inventory
