WITH {fitting}
SELECT payment_id, pay_date, user_id, amount, created_at FROM counted
