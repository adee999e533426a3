WITH {fitting},
events AS (
    SELECT *, row_number() OVER (
        PARTITION BY status, payment_id ORDER BY created_at::DATE, user_id, amount
    ) AS place
    FROM payments
),
explained AS (
    SELECT amount, true AS present,
        CASE
            WHEN status IS DISTINCT FROM 'completed' THEN 1
            WHEN place > 1 THEN 2
            WHEN actuals.user_id IS NULL THEN 3
            WHEN reg_month IS NULL OR reg_month NOT IN ('2026-01-01', '2026-02-01') THEN 4
            WHEN created_at IS NULL THEN 5
            WHEN created_at::DATE < reg_date THEN 6
            WHEN created_at::DATE > reg_date + 89 THEN 7
            WHEN rev_1m <= 0 THEN 8
            WHEN created_at::DATE <= reg_date + 30 THEN 9
            ELSE 10
        END AS reason_order
    FROM events LEFT JOIN actuals USING (user_id)
)
SELECT reason_order::INTEGER AS reason_order, reason, count(present) AS n_rows,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_usd
FROM unnest([
    'not_completed', 'duplicate', 'unknown_user', 'outside_cohort', 'undated', 'before_registration',
    'after_horizon', 'not_buyer', 'first_month', 'later_months'
]) WITH ORDINALITY reasons(reason, reason_order)
LEFT JOIN explained USING (reason_order)
GROUP BY ALL
