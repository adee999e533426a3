WITH {fitting}
SELECT reg_month AS kpi_dt, (reg_month - INTERVAL 5 MONTH)::DATE AS cohort_since,
    (reg_month - INTERVAL 3 MONTH)::DATE AS cohort_before, count(*) AS users_served
FROM accounts
WHERE reg_month IS NOT NULL
GROUP BY ALL
