WITH {fitting},
grid AS (
    SELECT reg_month, kpi_dt AS pay_month, count(*) AS cohort_users
    FROM accounts JOIN months ON kpi_dt BETWEEN reg_month AND '2026-06-01'
    WHERE reg_month >= '2025-07-01'
    GROUP BY ALL
),
monthly AS (SELECT *, date_trunc('month', pay_date)::DATE AS pay_month FROM paid WHERE day_offset >= 0)
SELECT reg_month, date_diff('month', reg_month, pay_month)::INTEGER AS month_offset, cohort_users,
    count(DISTINCT user_id) FILTER (amount > 0) AS payers,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue_usd,
    sum(revenue_usd) OVER (PARTITION BY reg_month ORDER BY pay_month)::DECIMAL(28, 2) AS cumulative_usd
FROM grid LEFT JOIN monthly USING (reg_month, pay_month)
GROUP BY reg_month, pay_month, cohort_users
