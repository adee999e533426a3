WITH {live}
SELECT * FROM stamped
