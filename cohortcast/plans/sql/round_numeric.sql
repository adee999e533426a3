WITH {live}
SELECT user_id, forecast_1m_usd, TRY_CAST(forecast_1m_usd::VARCHAR AS DECIMAL(18, 6)) AS exact_usd,
    round(exact_usd, 2)::DECIMAL(18, 2) AS rounded_usd
FROM latest
