SELECT user_id, forecast_1m_usd, coeff_1m_to_3m, {projection} AS forecast_3m_usd FROM user_forecast_3m
