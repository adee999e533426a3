WITH {live}
SELECT user_id, reg_month, country,
    row_number() OVER (peers ORDER BY forecast_3m_usd DESC, user_id)::INTEGER AS user_rank,
    forecast_3m_usd, forecast_3m_usd / sum(forecast_3m_usd) OVER peers AS group_share
FROM scores JOIN accounts USING (user_id)
WHERE forecast_3m_usd > 0
WINDOW peers AS (PARTITION BY reg_month, country)
QUALIFY user_rank <= 20
