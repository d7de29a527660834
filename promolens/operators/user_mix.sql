SELECT * FROM user_mix
