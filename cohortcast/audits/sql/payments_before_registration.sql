WITH {fitting}
SELECT user_id, reg_date, count(*) AS n_early, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS early_usd,
    (reg_date - min(pay_date))::INTEGER AS max_days_early
FROM paid
WHERE pay_date < reg_date
GROUP BY user_id, reg_date
