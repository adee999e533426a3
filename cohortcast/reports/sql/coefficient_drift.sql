WITH {live},
earlier AS (SELECT * REPLACE ((kpi_dt + INTERVAL 1 MONTH)::DATE AS kpi_dt) FROM history WHERE buyers >= 100)
SELECT kpi_dt, country, age_group, gender, scores.coeff_1m_to_3m, earlier.coeff_1m_to_3m AS previous_coeff,
    (scores.coeff_1m_to_3m - earlier.coeff_1m_to_3m)::DECIMAL(18, 4) AS coeff_change,
    count(*) AS n_users, coalesce(sum(forecast_3m_usd), 0)::DECIMAL(28, 2) AS total_3m_usd
FROM scores JOIN winners USING (user_id) LEFT JOIN earlier USING (kpi_dt, country, age_group, gender)
GROUP BY ALL
