SELECT * FROM product_performance
