WITH {live},
labelled AS (
    SELECT reg_month, {segment}, forecast_3m_usd,
        TRY_CAST(forecast_1m_usd::VARCHAR AS DECIMAL(18, 6)) AS exact_usd
    FROM scores JOIN accounts USING (user_id), levels
)
SELECT reg_month, country, age_group, gender, count(*) AS n_users, count(forecast_3m_usd) AS n_projected,
    sum(if(forecast_3m_usd IS NULL, 0, exact_usd))::DECIMAL(28, 6) AS total_1m_usd,
    coalesce(sum(forecast_3m_usd), 0)::DECIMAL(28, 2) AS total_3m_usd
FROM labelled
WHERE country || age_group || gender IS NOT NULL
GROUP BY ALL
