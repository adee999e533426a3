WITH {fitting}
SELECT kpi_dt, user_id, reg_date
FROM months JOIN accounts ON date_diff('month', reg_month, kpi_dt) IN (4, 5)
WHERE kpi_dt BETWEEN '2025-11-01' AND '2026-06-01'
