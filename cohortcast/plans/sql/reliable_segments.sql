WITH {fitting}
SELECT * FROM june_fit WHERE buyers >= 100
