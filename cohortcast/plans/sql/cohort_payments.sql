WITH {fitting}
SELECT user_id, payment_id, amount, pay_date, country, age_group, gender, reg_date, day_offset
FROM paid
WHERE reg_month IN ('2026-01-01', '2026-02-01')
