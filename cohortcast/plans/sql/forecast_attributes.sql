WITH {live}
SELECT * EXCLUDE (calc_dt) FROM batch WHERE reg_month IS NOT NULL
