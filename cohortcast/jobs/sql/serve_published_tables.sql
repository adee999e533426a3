WITH {fitting},
feed AS (FROM forecast_1m),
history AS (FROM june_fit UNION ALL FROM coefficients WHERE kpi_dt <> '2026-06-01'),
{scoring}, {gate},
seen_history AS (
    SELECT 'start' AS stage, * FROM coefficients UNION ALL SELECT unnest(['monthly', 'hourly']), * FROM history
),
seen_users AS (
    SELECT unnest(['start', 'monthly']) AS stage, * FROM user_forecast_3m
    UNION ALL SELECT 'hourly', * FROM published
    UNION ALL SELECT 'hourly', * FROM user_forecast_3m ANTI JOIN published USING (user_id)
)
SELECT stage, kpi_dt, count(country) AS n_segments,
    max(coeff_1m_to_3m) FILTER (country || age_group || gender = '') AS overall_coeff,
    count(user_id) AS n_users, coalesce(sum(forecast_3m_usd), 0)::DECIMAL(28, 2) AS total_3m_usd,
    max(updated_at) AS newest_updated_at
FROM (
    FROM seen_history
    UNION ALL BY NAME
    SELECT stage, reg_month AS kpi_dt, user_id, forecast_3m_usd, updated_at
    FROM seen_users LEFT JOIN accounts USING (user_id)
)
GROUP BY ALL
