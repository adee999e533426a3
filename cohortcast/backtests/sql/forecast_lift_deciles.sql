WITH {live},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY forecast_3m_usd DESC, user_id) AS place, count(*) OVER () AS n
    FROM usable_scores JOIN actuals USING (user_id)
    WHERE reg_month < '2026-04-01'
)
SELECT (10 * (place - 1) // n + 1)::INTEGER AS decile, count(*) AS n_users,
    min(forecast_3m_usd) AS min_projection, max(forecast_3m_usd) AS max_projection,
    sum(forecast_3m_usd)::DECIMAL(28, 2) AS projected_usd, sum(rev_3m)::DECIMAL(28, 2) AS actual_usd
FROM ranked
GROUP BY ALL
