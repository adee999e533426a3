-- forecast_1m_usd, taken at six decimals as it is printed, times 1 + coeff_1m_to_3m.
TRY_CAST(
    round(
        TRY_CAST(forecast_1m_usd::VARCHAR AS DECIMAL(18, 6))::DECIMAL(19, 6) * (1 + coeff_1m_to_3m), 2
    ) AS DECIMAL(18, 2)
)
