WITH {fitting}
SELECT user_id, pay_date, day_offset, count(*) AS n_payments, sum(amount)::DECIMAL(28, 2) AS amount
FROM paid
WHERE reg_date IS NOT NULL
GROUP BY ALL
