WITH {fitting}
FROM june_fit UNION ALL FROM coefficients WHERE kpi_dt <> '2026-06-01'
