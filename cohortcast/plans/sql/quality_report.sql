WITH {staged}, {gate}
SELECT * FROM failures
