WITH {fitting}, on_record AS (FROM coefficients WHERE kpi_dt = '2026-06-01')
SELECT country, age_group, gender,
    june_fit.coeff_1m_to_3m AS fitted_coeff, on_record.coeff_1m_to_3m AS stored_coeff,
    (fitted_coeff - stored_coeff)::DECIMAL(18, 4) AS coeff_diff,
    june_fit.buyers AS fitted_buyers, on_record.buyers AS stored_buyers,
    CASE
        WHEN on_record.kpi_dt IS NULL THEN 'only_fitted'
        WHEN june_fit.kpi_dt IS NULL THEN 'only_stored'
        WHEN fitted_coeff IS NOT DISTINCT FROM stored_coeff AND fitted_buyers = stored_buyers THEN 'match'
        ELSE 'differs'
    END AS verdict
FROM june_fit FULL JOIN on_record USING (country, age_group, gender)
