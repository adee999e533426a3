SELECT user_id, registered_at, date_trunc('month', registered_at)::DATE AS reg_month FROM users
