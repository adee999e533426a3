WITH {live}
SELECT reg_month, country, count(*) AS n_users,
    sum(forecast_3m_usd)::DECIMAL(28, 2) AS projected_usd, sum(rev_3m)::DECIMAL(28, 2) AS actual_usd,
    (projected_usd - sum(round(rev_1m * (1 + coeff_1m_to_3m), 2)))::DECIMAL(28, 2) AS model_error_usd,
    (projected_usd - actual_usd - model_error_usd)::DECIMAL(28, 2) AS coeff_error_usd
FROM usable_scores JOIN actuals USING (user_id)
WHERE reg_month < '2026-04-01'
GROUP BY reg_month, country
