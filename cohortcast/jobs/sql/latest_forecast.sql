WITH {live}
SELECT * FROM latest
