WITH {fitting}
SELECT * EXCLUDE (registered_at, reg_month) FROM revenue WHERE reg_date IS NOT NULL
