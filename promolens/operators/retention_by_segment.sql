SELECT * FROM retention
