WITH {fitting}, rebuilt AS (FROM fits WHERE kpi_dt BETWEEN '2025-10-01' AND '2026-06-01')
FROM rebuilt UNION ALL FROM coefficients ANTI JOIN rebuilt USING (kpi_dt)
