SELECT * FROM post_demand
