WITH {fitting}
SELECT * EXCLUDE (created_at) FROM counted
