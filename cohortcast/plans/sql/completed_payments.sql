SELECT * EXCLUDE (status, created_at), created_at::DATE AS pay_date FROM payments WHERE status = 'completed'
