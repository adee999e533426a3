WITH {live}
SELECT * EXCLUDE (fallback_level) FROM candidates SEMI JOIN feed USING (user_id)
