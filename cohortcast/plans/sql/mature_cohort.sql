WITH {fitting}
SELECT user_id, country, age_group, gender, reg_date
FROM accounts
WHERE reg_month IN ('2026-01-01', '2026-02-01')
