WITH {live}
SELECT user_id,
    CASE
        WHEN kept.user_id IS NULL THEN 'insert'
        WHEN scores.user_id IS NULL THEN 'keep'
        WHEN kept.forecast_3m_usd IS DISTINCT FROM scores.forecast_3m_usd THEN 'change'
        ELSE 'same'
    END AS outcome,
    kept.forecast_3m_usd AS old_forecast_3m_usd,
    if(outcome = 'keep', kept.forecast_3m_usd, scores.forecast_3m_usd) AS new_forecast_3m_usd,
    (coalesce(new_forecast_3m_usd, 0) - coalesce(old_forecast_3m_usd, 0))::DECIMAL(28, 2) AS delta_usd
FROM scores FULL JOIN user_forecast_3m kept USING (user_id)
