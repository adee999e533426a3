WITH {live}
SELECT * FROM scores
