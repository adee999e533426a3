WITH {fitting}
SELECT * FROM june_fit
