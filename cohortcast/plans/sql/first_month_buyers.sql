WITH {fitting}
SELECT * EXCLUDE (kpi_dt, registered_at, reg_month) FROM cohort_buyers WHERE kpi_dt = '2026-06-01'
