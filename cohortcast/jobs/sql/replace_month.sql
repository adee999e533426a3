WITH {fitting}
SELECT kpi_dt, count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (is_stored) AS rows_after
FROM (
    SELECT kpi_dt, true AS was_stored, kpi_dt <> '2026-06-01' AS is_stored FROM coefficients
    UNION ALL SELECT kpi_dt, false, true FROM june_fit
)
GROUP BY ALL
