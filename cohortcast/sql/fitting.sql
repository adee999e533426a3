-- From users and payments to the coefficients of every month.
accounts AS (
    SELECT *, registered_at::DATE AS reg_date, date_trunc('month', registered_at)::DATE AS reg_month
    FROM users
),
levels (fallback_level, by_country, by_age, by_gender) AS (
    VALUES (1, true, true, true), (2, true, true, false), (3, true, false, true),
        (4, false, true, true), (5, true, false, false), (6, false, true, false),
        (7, false, false, true), (8, false, false, false)
),
months AS (
    SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS kpi_dt
),
counted AS (
    SELECT payment_id, user_id, amount, created_at::DATE AS pay_date, created_at
    FROM payments
    WHERE status = 'completed'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY pay_date, user_id, amount, created_at) = 1
),
paid AS (
    SELECT *, (pay_date - reg_date)::INTEGER AS day_offset FROM accounts JOIN counted USING (user_id)
),
revenue AS (
    SELECT user_id, country, age_group, gender, registered_at, reg_date, reg_month,
        sum(if(day_offset BETWEEN 0 AND 30, amount, NULL))::DECIMAL(28, 2) AS rev_1m,
        sum(if(day_offset BETWEEN 0 AND 89, amount, NULL))::DECIMAL(28, 2) AS rev_3m
    FROM paid
    GROUP BY ALL
),
actuals AS (
    SELECT accounts.*, coalesce(rev_1m, 0) AS rev_1m, coalesce(rev_3m, 0) AS rev_3m
    FROM accounts LEFT JOIN revenue USING (user_id)
),
cohort_buyers AS (
    SELECT * FROM months JOIN revenue ON date_diff('month', reg_month, kpi_dt) IN (4, 5) WHERE rev_1m > 0
),
members AS (
    SELECT * FROM (SELECT kpi_dt, user_id, rev_1m, rev_3m, {segment} FROM cohort_buyers, levels)
    WHERE country || age_group || gender IS NOT NULL
),
segments AS (
    SELECT kpi_dt, country, age_group, gender,
        count(*) AS buyers, sum(rev_1m) AS rev_1m, sum(rev_3m) AS rev_3m
    FROM members
    GROUP BY ALL
),
fits AS (
    SELECT kpi_dt, country, age_group, gender, {coefficient} AS coeff_1m_to_3m, buyers FROM segments
    UNION ALL
    SELECT kpi_dt, '', '', '', NULL, 0 FROM months ANTI JOIN segments USING (kpi_dt)
),
june_members AS (SELECT * EXCLUDE (kpi_dt) FROM members WHERE kpi_dt = '2026-06-01'),
june_segments AS (SELECT * EXCLUDE (kpi_dt) FROM segments WHERE kpi_dt = '2026-06-01'),
june_fit AS (SELECT * FROM fits WHERE kpi_dt = '2026-06-01')
