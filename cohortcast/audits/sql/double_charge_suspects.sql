WITH charges AS (
    SELECT * FROM payments
    WHERE status = 'completed' AND amount > 0 AND COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY created_at, user_id, amount) = 1
),
paused AS (
    SELECT *, created_at > lag(created_at) OVER (
        PARTITION BY user_id, amount ORDER BY created_at, payment_id
    ) + INTERVAL 60 SECOND AS starts
    FROM charges
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY user_id, amount ORDER BY created_at, payment_id
    ) AS burst_no
    FROM paused
)
SELECT first(payment_id ORDER BY created_at, payment_id) AS first_payment_id, user_id, amount,
    min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n_payments,
    (amount * (n_payments - 1))::DECIMAL(28, 2) AS excess_usd
FROM numbered
GROUP BY user_id, amount, burst_no
HAVING n_payments > 1
