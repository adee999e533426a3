WITH {live}
SELECT * FROM scores ORDER BY user_id
