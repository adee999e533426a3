WITH {fitting},
feed AS (FROM forecast_1m),
history AS (FROM june_fit UNION ALL FROM coefficients WHERE kpi_dt <> '2026-06-01'),
{scoring}, {gate}
SELECT * FROM published
