WITH {staged}
SELECT * FROM batch
